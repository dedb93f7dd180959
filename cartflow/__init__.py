"""cartflow: e-commerce event analytics on Apache Spark.

The package turns two event topics (transactions and user activity) into a
landing zone of labelled batches, flattens those batches into gold fact and
dimension tables, and computes the sales, product, country and engagement
KPIs of a dashboard -- in batch or as Structured Streaming queries.

Layout:
    schemas     payload, transport and gold schemas
    session     session defaults and the shared work folder
    functions   column expressions (JSON codec, money, batch labels)
    operators   DataFrame -> DataFrame building blocks
    sources     readers and writers (message bus, landing zone, gold store)
    plans       end-to-end jobs over a folder of tables
    streaming   incremental versions of the ingest, transform and KPI jobs
"""

__version__ = "0.1.0"

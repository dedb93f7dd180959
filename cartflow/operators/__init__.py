"""DataFrame-to-DataFrame building blocks of the ingest, transform and KPI jobs."""

"""End-to-end jobs over a folder of tables.

Every function here takes ``(spark, tables)`` where ``tables`` is a folder
holding one Parquet dataset per table (``topic_messages``, ``landing_files``,
``gold_transaction_lines``, ``gold_user_events``), and returns a DataFrame.
Jobs that store output take an optional ``out`` folder; by default they write
below the session's shared checkpoint folder.
"""

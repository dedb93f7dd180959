"""Structured Streaming versions of the ingest, transform and KPI jobs.

Every query keeps its progress in a checkpoint folder, so stopping and
restarting it on the same checkpoint neither loses nor repeats input.  The
same DataFrame functions as the batch jobs do the work.
"""

"""Batch labels: ``yyyy-MM-dd_HH-mm_batch`` in UTC, carried into landing and gold paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_TIME_FORMAT = "yyyy-MM-dd_HH-mm"
LABEL_SUFFIX = "_batch"


def batch_label(ts: Column) -> Column:
    """The label of a batch cut at ``ts`` (a timestamp), e.g. ``2026-03-02_08-30_batch``, in UTC.

    ``date_format`` prints wall-clock time in the session's zone; shifting the
    instant by that zone's offset first makes the label UTC whatever the
    session's zone is.
    """
    utc_wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall_clock, LABEL_TIME_FORMAT), F.lit(LABEL_SUFFIX))


def landing_batch_id(path: Column) -> Column:
    """Batch id of a landing file: its path without the leading ``landing/`` and trailing ``.json``."""
    return F.regexp_replace(F.regexp_replace(path, r"^landing/", ""), r"\.json$", "")


def gold_batch_id(batch_dir: Column) -> Column:
    """Batch id of a stored gold directory: without the leading ``gold/`` and trailing ``_transformed``."""
    return F.regexp_replace(F.regexp_replace(batch_dir, r"^gold/", ""), r"_transformed$", "")


def label_minute(name: Column) -> Column:
    """The UTC minute encoded in a name ending in ``yyyy-MM-dd_HH-mm_batch`` (optionally ``.json``)."""
    stamp = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2})_batch(\.json)?$", 1)
    # The label is UTC: parse it with an explicit offset, not in the session's zone.
    return F.try_to_timestamp(F.concat(F.nullif(stamp, F.lit("")), F.lit("+0000")), F.lit(LABEL_TIME_FORMAT + "Z"))


def label_day(name: Column) -> Column:
    """The date at the start of the last path element, e.g. ``.../2026-03-02_00-21_batch_transformed``."""
    stamp = F.regexp_extract(name, r"(?:^|/)(\d{4}-\d{2}-\d{2})_[^/]*$", 1)
    return F.try_to_date(F.nullif(stamp, F.lit("")), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))

"""Facts and KPIs do not depend on batch boundaries or partition counts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartflow.operators import kpis
from cartflow.plans.landing import gold_frames
from tests import golden

N = len(golden.ENVELOPES)


def split_files(cuts):
    bounds = [0, *sorted(set(cuts)), N]
    files = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if hi > lo:
            files.append((f"landing/p/2026-04-05_10-{i:02d}_batch.json", golden.content(golden.ENVELOPES[lo:hi])))
    return files


def baseline(spark):
    lines, events = gold_frames(golden.landing_files(spark))
    return sorted(map(tuple, kpis.kpi_summary(lines.drop("batch_id"), events.drop("batch_id")).collect()))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.integers(min_value=1, max_value=N - 1), max_size=4), partitions=st.integers(1, 5))
def test_kpis_ignore_batch_boundaries_and_partitions(spark, cuts, partitions):
    files = golden.landing_files(spark, split_files(cuts)).repartition(partitions)
    lines, events = gold_frames(files)
    assert lines.count() == 6 and events.count() == 5
    got = sorted(map(tuple, kpis.kpi_summary(lines.drop("batch_id"), events.drop("batch_id")).collect()))
    assert got == baseline(spark)

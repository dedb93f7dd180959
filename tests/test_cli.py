"""The command line runs the transform and prints the KPI cards."""

import os

from cartflow.__main__ import main
from tests import golden


def test_transform_then_kpis(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing", "ingest-000")
    os.makedirs(landing)
    with open(os.path.join(landing, "2026-04-05_10-00_batch.json"), "w") as fh:
        fh.write(golden.content())
    gold = os.path.join(scratch, "gold")
    assert main(["transform", "--landing", os.path.join(scratch, "landing"), "--gold", gold]) == 0
    assert main(["kpis", "--gold", gold]) == 0
    printed = capsys.readouterr().out
    assert "'malformed_files': 0" in printed
    assert "$132.00" in printed and "Total Spent $88.00" in printed


def test_transform_with_no_files_writes_nothing(spark, scratch, capsys):
    assert main(["transform", "--landing", os.path.join(scratch, "none"), "--gold", os.path.join(scratch, "gold")]) == 0
    assert "nothing written" in capsys.readouterr().out
    assert not os.path.exists(os.path.join(scratch, "gold"))


def test_stream_kpis_catches_up_and_prints_cards(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing", "ingest-000")
    os.makedirs(landing)
    with open(os.path.join(landing, "2026-04-05_10-00_batch.json"), "w") as fh:
        fh.write(golden.content())
    args = ["stream-kpis", "--landing", os.path.join(scratch, "landing"), "--out", os.path.join(scratch, "kpis"),
            "--checkpoint", os.path.join(scratch, "ck"), "--once"]
    assert main(args) == 0
    printed = capsys.readouterr().out
    assert "$132.00" in printed and "3 times used" in printed

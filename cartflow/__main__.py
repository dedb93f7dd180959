"""Command line: run the ingest, transform and KPI jobs.

    python -m cartflow ingest --servers broker:9092 --landing /data/landing --checkpoint /data/ck/ingest
    python -m cartflow transform --landing /data/landing-files --gold /data/gold [--latest-only]
    python -m cartflow stream-gold --landing /data/landing-files --gold /data/gold --checkpoint /data/ck/gold
    python -m cartflow kpis --gold /data/gold
    python -m cartflow stream-kpis --landing /data/landing-files --out /data/kpis --checkpoint /data/ck/kpis

``--once`` makes a streaming job process everything available and stop (for a
scheduler); without it the job runs on a processing-time trigger.
"""

from __future__ import annotations

import argparse
import sys

from cartflow.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (default: from spark-submit or the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="land bus records as labelled landing batches")
    ingest.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    ingest.add_argument("--topics", default="transaction_events,user_events", help="comma-separated topic list")
    ingest.add_argument("--landing", required=True, help="landing folder (JSON Lines per batch label)")
    ingest.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    ingest.add_argument("--starting", default="latest", help="offsets for a first run: latest or earliest")
    ingest.add_argument("--max-offsets", type=int, default=None, help="records per micro-batch bound")
    ingest.add_argument("--min-partitions", type=int, default=None, help="split busy bus partitions over tasks")
    ingest.add_argument("--trigger", default="3 minutes", help="processing-time trigger when not --once")
    ingest.add_argument("--once", action="store_true", help="land what is available, then stop")
    ingest.add_argument("--duration", type=float, default=None, help="land for this many seconds, then stop")

    transform = sub.add_parser("transform", help="landing array files to gold facts and dimensions")
    transform.add_argument("--landing", required=True, help="landing folder: <label>.json array files, or records")
    transform.add_argument("--records", action="store_true", help="the landing holds JSON Lines records from `ingest`")
    transform.add_argument("--gold", required=True, help="gold store folder")
    transform.add_argument("--latest-only", action="store_true", help="only the most recently modified file")

    stream = sub.add_parser("stream-gold", help="incrementally transform new landing files")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--records", action="store_true", help="the landing holds JSON Lines records from `ingest`")
    stream.add_argument("--gold", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files", type=int, default=1000, help="landing files per micro-batch")
    stream.add_argument("--trigger", default="3 minutes")
    stream.add_argument("--once", action="store_true")

    kpis = sub.add_parser("kpis", help="print the seven headline KPIs of a gold store")
    kpis.add_argument("--gold", required=True)

    running = sub.add_parser("stream-kpis", help="keep the seven KPIs current from new landing files")
    running.add_argument("--landing", required=True)
    running.add_argument("--out", required=True, help="folder of the running per-key totals")
    running.add_argument("--checkpoint", required=True)
    running.add_argument("--max-files", type=int, default=1000)
    running.add_argument("--trigger", default="1 minute")
    running.add_argument("--once", action="store_true", help="catch up, print the KPIs and stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"cartflow-{args.command}")

    if args.command == "ingest":
        from cartflow.sources.bus import read_topics
        from cartflow.streaming.ingest import ingest_available, ingest_for, start_ingest

        records = read_topics(spark, args.servers, args.topics, args.starting, args.max_offsets, args.min_partitions)
        if args.duration:
            landed = ingest_for(records, args.landing, args.checkpoint, args.duration)
        elif args.once:
            landed = ingest_available(records, args.landing, args.checkpoint)
        else:
            start_ingest(records, args.landing, args.checkpoint, available_now=False,
                         processing_time=args.trigger).awaitTermination()
            return 0
        print(f"{landed} messages landed")

    elif args.command == "transform":
        from cartflow.plans.landing import latest_file, transform_landing, transform_records
        from cartflow.sources.landing import read_array_files, read_landing

        if args.records:
            report = transform_records(read_landing(spark, args.landing), args.gold)
            print(f"gold written to {report.out}")
            return 0
        files = read_array_files(spark, args.landing)
        if args.latest_only:
            from pyspark.sql import functions as F

            newest = latest_file(files).first()
            files = files.filter(F.col("path") == (newest["path"] if newest else None))
        if files.isEmpty():
            print("no landing files; nothing written")
            return 0
        report = transform_landing(files, args.gold)
        print(f"gold written to {report.out}: {report.metrics}")

    elif args.command == "stream-gold":
        from cartflow.sources.landing import stream_array_files, stream_landing
        from cartflow.streaming.gold import start_gold

        if args.records:
            source = stream_landing(spark, args.landing, args.max_files)
        else:
            source = stream_array_files(spark, args.landing, args.max_files)
        start_gold(source, args.gold, args.checkpoint, available_now=args.once, processing_time=args.trigger,
                   landing=args.landing if args.records else None).awaitTermination()

    elif args.command == "kpis":
        from cartflow.plans.dashboard import gold_store_cards

        gold_store_cards(spark, args.gold).orderBy("position").show(truncate=False)

    elif args.command == "stream-kpis":
        from cartflow.operators.kpis import kpi_cards
        from cartflow.sources.landing import stream_array_files
        from cartflow.streaming import aggregates as agg

        lines, events = agg.clean_frames(stream_array_files(spark, args.landing, args.max_files))
        query = agg.start_running(agg.kpi_totals(lines, events), args.out, args.checkpoint, mode="update",
                                  available_now=args.once, processing_time=args.trigger)
        query.awaitTermination()
        kpi_cards(agg.kpis_from_totals(agg.read_running(spark, args.out, agg.KPI_TOTALS, ["kind", "key"]))).show(truncate=False)

    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the ingestion job, a backfill or a report.

    python -m logweave ingest  <landing> <table> --checkpoint <dir> [--quarantine <dir>]
    python -m logweave launch  <events> --settings <file or table> [--profile <name>]
    python -m logweave backfill <landing> <table> [--quarantine <dir>]
    python -m logweave report  <name> <tables_dir> <out>

(or ``spark-submit logweave/__main__.py ...`` on a cluster).  ``ingest`` follows landed
text files, or pushed events with ``--events``.  ``launch`` ingests pushed events as a
settings profile says.  Both run until stopped; ``--drain`` processes what has landed
and exits.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from logweave.plans import eventlog, events, lines, settings, users

    found = {}
    for module in (eventlog, events, lines, settings, users):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="stream landed log files into the event-log table")
    ingest.add_argument("landing")
    ingest.add_argument("table")
    ingest.add_argument("--checkpoint", help="omit to run without a checkpoint (per-batch appends)")
    ingest.add_argument("--quarantine")
    ingest.add_argument("--quarantine-checkpoint")
    ingest.add_argument("--interval", type=float, default=10.0)
    ingest.add_argument("--max-files", type=int)
    ingest.add_argument("--max-files-per-trigger", type=int)
    ingest.add_argument("--by-date", action="store_true", help="lay the table out by record date")
    ingest.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    ingest.add_argument("--whole-files", action="store_true", help="keep byte-order marks; each file must fit in memory")
    ingest.add_argument("--events", action="store_true", help="the landing folder holds pushed events as Parquet")
    launch = sub.add_parser("launch", help="ingest pushed events with the settings of a profile")
    launch.add_argument("landing")
    launch.add_argument("--settings", required=True, help="a .properties file, or a Parquet table of settings entries")
    launch.add_argument("--profile", action="append", help="profile to start, may be repeated; all valid ones if omitted")
    launch.add_argument("--max-files-per-trigger", type=int)
    launch.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    backfill = sub.add_parser("backfill", help="parse every landed file once as a batch")
    backfill.add_argument("landing")
    backfill.add_argument("table")
    backfill.add_argument("--quarantine")
    backfill.add_argument("--by-date", action="store_true")
    report = sub.add_parser("report", help="run a report over a folder of tables and write it as Parquet")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("tables_dir")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logweave-{args.command}").getOrCreate()
    from logweave.operators.events import decode_events
    from logweave.sources.tables import read_event_stream, read_log_lines, read_properties
    from logweave.streaming.triggers import drain

    def pushed_lines():
        return decode_events(
            read_event_stream(spark, args.landing, max_files_per_trigger=args.max_files_per_trigger, body_only=True)
        )

    if args.command == "launch":
        from logweave.streaming.profiles import launch_profiles

        one_file = args.settings.endswith(".properties")
        entries = read_properties(spark, args.settings) if one_file else spark.read.parquet(args.settings)
        runs = launch_profiles(entries, pushed_lines(), args.profile)
        if args.drain:
            drain([query for run in runs for query in run.queries])
        elif runs:
            spark.streams.awaitAnyTermination()
    elif args.command == "ingest":
        from logweave.streaming.ingest import ingest_stream

        queries = ingest_stream(
            pushed_lines()
            if args.events
            else read_log_lines(
                spark, args.landing, max_files_per_trigger=args.max_files_per_trigger, whole_files=args.whole_files
            ),
            args.table,
            args.checkpoint,
            quarantine_path=args.quarantine,
            quarantine_checkpoint=args.quarantine_checkpoint,
            interval=args.interval,
            max_files=args.max_files,
            partition_by=["date"] if args.by_date else None,
        )
        if args.drain:
            drain(queries)
        else:
            spark.streams.awaitAnyTermination()
    elif args.command == "backfill":
        from logweave.streaming.ingest import backfill as run_backfill

        run_backfill(
            read_log_lines(spark, args.landing, streaming=False),
            args.table,
            args.quarantine,
            partition_by=["date"] if args.by_date else None,
        )
    else:
        _reports()[args.name](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

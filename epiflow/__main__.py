"""Command-line entry: one sub-command per report, plus any named job.

    python -m epiflow total-cases   --input IN --out OUT [--all-locations]
    python -m epiflow deaths        --input IN --start yyyy-MM-dd --end yyyy-MM-dd --out OUT
    python -m epiflow per-million   --input IN --populations POP --out OUT [--per-row] [--unquoted]
    python -m epiflow job NAME      --tables DIR --out OUT
    python -m epiflow ingest        --input FOLDER --typed T --quarantine Q --checkpoint C [--every SECONDS]

On a cluster: ``spark-submit --py-files epiflow.zip epiflow/__main__.py <sub-command> ...``.

``IN`` is a raw report file or a folder of them, ``POP`` the raw population listing, both
on any Hadoop file system. Reports replace earlier output only after they succeed. A
rejected date range is reported on stderr and exits with status 2, before anything is read.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from epiflow.operators.ranges import RangeError, validate_range
from epiflow.plans import catalog, reports
from epiflow.session import apply_recommended_conf
from epiflow.sources.lines import read_report_file_lines, read_text_lines
from epiflow.streaming.jobs import start_report_ingest


def job_names() -> list[str]:
    """Names of the jobs defined in ``epiflow.plans.catalog``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epiflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    totals = sub.add_parser("total-cases", help="total cases per location in the coverage window")
    totals.add_argument("--input", required=True)
    totals.add_argument("--out", required=True)
    totals.add_argument("--all-locations", action="store_true", help="keep World and International")

    deaths = sub.add_parser("deaths", help="total deaths per location in a validated day range")
    deaths.add_argument("--input", required=True)
    deaths.add_argument("--start", required=True)
    deaths.add_argument("--end", required=True)
    deaths.add_argument("--out", required=True)

    rates = sub.add_parser("per-million", help="cases per million inhabitants per location")
    rates.add_argument("--input", required=True)
    rates.add_argument("--populations", required=True)
    rates.add_argument("--out", required=True)
    rates.add_argument("--per-row", action="store_true", help="divide each line, then sum")
    rates.add_argument("--unquoted", action="store_true", help="split the listing at every comma")

    ingest = sub.add_parser("ingest", help="ingest raw report files as they land in a folder")
    ingest.add_argument("--input", required=True, help="landing folder, searched recursively")
    ingest.add_argument("--typed", required=True)
    ingest.add_argument("--quarantine", required=True)
    ingest.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    ingest.add_argument("--files-per-batch", type=int, default=100)
    ingest.add_argument(
        "--every", type=int, default=0, help="keep running, one batch every SECONDS; 0 catches up and stops"
    )

    job = sub.add_parser("job", help="run a named job over a folder of tables, write Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> int:
    if args.command == "deaths":
        # Checked before any Spark work, so a bad range leaves earlier output untouched.
        try:
            validate_range(args.start, args.end)
        except RangeError as err:
            print(f"rejected range ({err.status}): {err}", file=sys.stderr)
            return 2
        reports.deaths_in_range_report(read_text_lines(spark, args.input), args.start, args.end, args.out)
    elif args.command == "total-cases":
        reports.total_cases_report(read_text_lines(spark, args.input), args.out, include_aggregates=args.all_locations)
    elif args.command == "per-million":
        lines = read_text_lines(spark, args.input)
        listing = read_text_lines(spark, args.populations)
        job = reports.cases_per_million_row_rates_report if args.per_row else reports.cases_per_million_report
        job(lines, listing, args.out, quotes=not args.unquoted)
    elif args.command == "ingest":
        stream = read_report_file_lines(spark, args.input, stream=True, max_files_per_trigger=args.files_per_batch)
        trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
        start_report_ingest(stream, args.typed, args.quarantine, args.checkpoint, trigger).awaitTermination()
    elif args.command == "job":
        if args.name not in job_names():
            print(f"unknown job {args.name!r}; known: {', '.join(job_names())}", file=sys.stderr)
            return 2
        getattr(catalog, args.name)(spark, args.tables).write.parquet(args.out)
    return 0


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"epiflow {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    try:
        return run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())

"""Command line for the batch jobs.

    python -m grantscope enrich --tables s3a://bucket/tables --target s3a://bucket/out
    python -m grantscope report --tables s3a://bucket/tables
    python -m grantscope run grants_by_country --tables s3a://bucket/tables --output s3a://bucket/r

Under spark-submit, ship the package with `--py-files` and submit a script
that calls `grantscope.__main__.main()`; master and resources come from
spark-submit.

`enrich` reads landed wide exports (the `projects` table of `--tables`, or
raw CSV exports with `--exports`), validates the dimensions, enriches and
writes. `report` prints the grant report. `run` runs any batch job of
`grantscope.plans` by name and shows or writes its result.
"""

from __future__ import annotations

import argparse
import sys

from grantscope.plans import (
    approx,
    audits,
    breakdowns,
    enrichment,
    history,
    intake,
    jobs,
    learned,
    portfolio,
    reports,
    resolution,
)
from grantscope.session import build_session
from grantscope.sources.exports import read_country_metadata, read_wide_export
from grantscope.sources.tables import (
    DEFAULT_PROFILE,
    PROFILES,
    Dimensions,
    load_dimensions,
    read_projects,
)


# Modules whose public `(spark, folder)` functions can be run by name.
JOB_MODULES = (
    reports,
    enrichment,
    resolution,
    audits,
    breakdowns,
    history,
    intake,
    approx,
    learned,
    portfolio,
)


def find_job(name: str):
    """The batch job called `name`, looked up in the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        defined_here = getattr(job, "__module__", None) == module.__name__
        if callable(job) and defined_here and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grantscope")
    sub = parser.add_subparsers(dest="command", required=True)

    enrich = sub.add_parser("enrich", help="validate, enrich and write landed exports")
    enrich.add_argument("--tables", required=True, help="folder with the dimension tables")
    enrich.add_argument("--exports", help="folder of raw export files; default: the projects table")
    enrich.add_argument("--exports-format", default="csv")
    enrich.add_argument("--line-breaks", action="store_true", help="texts in CSV exports may hold line breaks")
    enrich.add_argument("--metadata", help="country metadata file; default: the country_metadata table")
    enrich.add_argument("--metadata-format", default="csv")
    enrich.add_argument("--target", required=True)
    enrich.add_argument("--format", default="parquet")
    enrich.add_argument("--table-name")
    enrich.add_argument("--mode", default="errorifexists")
    enrich.add_argument("--profile", default=DEFAULT_PROFILE, choices=PROFILES)
    enrich.add_argument("--partition-by", nargs="*")

    report = sub.add_parser("report", help="print grants by income group")
    report.add_argument("--tables", required=True)
    report.add_argument("--profile", default=DEFAULT_PROFILE, choices=PROFILES)

    run = sub.add_parser("run", help="run one batch job by name")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--output", help="folder to write; default: show the first rows")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")

    args = parser.parse_args(argv)
    spark = build_session(f"grantscope-{args.command}")
    if args.command == "enrich":
        records = (
            read_wide_export(spark, args.exports, args.exports_format, multi_line=args.line_breaks)
            if args.exports
            else read_projects(spark, args.tables)
        )
        dims = load_dimensions(spark, args.tables)
        if args.metadata:
            metadata = read_country_metadata(spark, args.metadata, args.metadata_format)
            dims = Dimensions.from_frames(metadata, dims.registry, dims.overrides)
        jobs.run_batch_job(
            records,
            dims,
            args.target,
            file_format=args.format,
            table_name=args.table_name,
            mode=args.mode,
            profile=args.profile,
            partition_by=args.partition_by,
        )
    elif args.command == "report":
        reports.grants_by_income_group(spark, args.tables, args.profile).show(truncate=False)
    else:
        result = find_job(args.job)(spark, args.tables)
        if args.output:
            from grantscope.sources.sinks import write_files

            write_files(result, args.output, file_format=args.format, mode=args.mode)
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line for the census jobs, for ``spark-submit`` or ``python -m censoflow``.

    python -m censoflow run-year --storage ROOT --warehouse DIR --year 2025 \\
        --archive raw/censo_escolar/2025/microdados.zip --stamp 1767225600 [--reset]
    python -m censoflow load-year --storage ROOT --warehouse DIR --year 2025
    python -m censoflow backfill-staging --storage ROOT --warehouse DIR
    python -m censoflow report NAME --tables DIR --out PATH

``report`` writes any table-driven report of :mod:`censoflow.queries` as
Parquet.  The session comes from ``spark-submit`` (or a local one); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from censoflow import queries
from censoflow.session import census_session

# Every report function defined in censoflow.queries.
REPORTS = sorted(
    name
    for name, obj in vars(queries).items()
    if inspect.isfunction(obj) and obj.__module__ == queries.__name__ and not name.startswith("_")
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="censoflow", description="School-census jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run-year", help="extract, load, transform and publish one census year")
    run.add_argument("--storage", required=True, help="root holding raw/ and landing/")
    run.add_argument("--warehouse", required=True, help="folder of the staging and analytics namespaces")
    run.add_argument("--year", required=True, type=int)
    run.add_argument("--archive", required=True, help="archive path relative to the storage root")
    run.add_argument("--stamp", required=True, type=int, help="run stamp of the landed versions")
    run.add_argument("--reset", action="store_true", help="drop staging and analytics first")

    load = sub.add_parser("load-year", help="stage the newest landing version of every table for a year")
    load.add_argument("--storage", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--year", required=True)

    back = sub.add_parser("backfill-staging", help="stage every table and year of the landing area")
    back.add_argument("--storage", required=True)
    back.add_argument("--warehouse", required=True)

    rep = sub.add_parser("report", help="write a table-driven report as Parquet")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    rep.add_argument("--out", required=True, help="output Parquet folder")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = census_session()
    if args.command == "report":
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    from censoflow.plans.census_run import run_census_year
    from censoflow.plans.landing_jobs import backfill_staging_years, load_year
    from censoflow.plans.warehouse import Warehouse

    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "run-year":
        result = run_census_year(spark, args.storage, warehouse, args.year, args.archive, args.stamp, reset=args.reset)
    elif args.command == "load-year":
        result = load_year(spark, args.storage, warehouse, args.year, strict=True)
    else:
        result = backfill_staging_years(spark, args.storage, warehouse)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

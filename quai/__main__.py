"""Command line: list the queries, look at a result or write it as a table.

    python -m quai list
    python -m quai preview station_zones_by_line --tables /data/landing --rows 5
    python -m quai run station_zones_by_line --tables /data/landing --out /data/results/zones
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quai.catalog import QUERIES
from quai.operators.ranking import preview


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quai", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding the landing tables as <name>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result table to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    look = sub.add_parser("preview", help="print the first rows of a query's result, by its first column")
    look.add_argument("name", choices=sorted(QUERIES))
    look.add_argument("--tables", required=True, help="folder holding the landing tables as <name>.parquet")
    look.add_argument("--rows", type=int, default=5)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = SparkSession.builder.appName(f"quai-{args.name}").getOrCreate()
    result = QUERIES[args.name](spark, args.tables)
    if args.command == "preview":
        preview(result, result.columns[0], args.rows).show(args.rows, truncate=80)
        return 0
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: build the warehouse, or run one catalogue query and print or store it.

    python -m reviewhouse build --input EXPORTS --output WAREHOUSE [--as-of 2025-01-01]
    python -m reviewhouse add --output WAREHOUSE --delivery 2025-w03 --reviews FILE [--format json]
    python -m reviewhouse query report_regional --input EXPORTS [--output TABLE_PATH]
    python -m reviewhouse query report_sliced --input EXPORTS --set 'years=[2023]' --set stars=null
    python -m reviewhouse list

Submit the same module with ``spark-submit`` on a cluster; the session picks up
the cluster's settings, and ``--cluster`` adds the wide-shuffle defaults.
"""

from __future__ import annotations

import argparse
import inspect
import json

from reviewhouse import schemas
from reviewhouse.plans import catalogue
from reviewhouse.plans.deliveries import apply_deliveries
from reviewhouse.plans.jobs import Warehouse
from reviewhouse.session import SNAPSHOT_CONF, create_session
from reviewhouse.sources import RawInputs, read_input

_HELPERS = {"snapshot", "layers", "warehouse"}


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(catalogue, inspect.isfunction)
        if fn.__module__ == catalogue.__name__ and name not in _HELPERS and not name.startswith("_")
    )


def _named_json(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewhouse")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster session settings")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="raw exports to bronze, silver and gold")
    build.add_argument("--input", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--format", default="parquet", choices=["parquet", "json"])
    build.add_argument("--as-of", default=None)
    build.add_argument("--table-format", default="parquet", choices=["parquet", "orc"])
    build.add_argument(
        "--source",
        action="append",
        default=[],
        type=_named_json,
        metavar="NAME=JSON",
        help="another file for one input (business, review, user, state): path, format and options",
    )
    add = sub.add_parser("add", help="add delivered reviews to a stored warehouse; prints the businesses they changed")
    add.add_argument("--output", required=True, help="the stored warehouse")
    add.add_argument("--delivery", required=True, help="a name for these reviews; one name is added only once")
    add.add_argument("--reviews", required=True)
    add.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    add.add_argument("--as-of", default=None)
    add.add_argument("--table-format", default="parquet", choices=["parquet", "orc"])
    query = sub.add_parser("query", help="run one catalogue query")
    query.add_argument("name", choices=query_names())
    query.add_argument("--input", required=True)
    query.add_argument("--output", default=None, help="store the result as Parquet here")
    query.add_argument("--as-of", default=None)
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_named_json,
        metavar="NAME=JSON",
        help="a parameter of the query, such as years, stars, threshold, categories or views",
    )
    sub.add_parser("list", help="list the catalogue queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return
    spark = create_session(app_name=f"reviewhouse-{args.command}", cluster=args.cluster)
    if args.as_of:
        spark.conf.set(SNAPSHOT_CONF, args.as_of)
    if args.command == "build":
        wh = Warehouse(spark, args.output, as_of=args.as_of, table_format=args.table_format)
        raw = RawInputs.in_folder(args.input, args.format)
        for name, source in args.source:
            raw = raw.with_source(name, **source)
        wh.run(raw)
        for count in wh.load_counts():
            print(f"{count.layer:6s} {count.entity:8s} read {count.rows_read} kept {count.rows_kept}")
        return
    if args.command == "add":
        wh = Warehouse(spark, args.output, as_of=args.as_of, table_format=args.table_format)
        reviews = read_input(spark, args.reviews, schemas.RAW_REVIEW, args.format)
        apply_deliveries(wh, [(args.delivery, reviews)]).show(50, truncate=False)
        return
    result = getattr(catalogue, args.name)(spark, args.input, **dict(args.set))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

"""Adding newly delivered reviews to a stored warehouse without rebuilding it.

A delivery is a named part of each review table. Every layer makes its part from
the one below, so old reviews are not read, and a part that is complete is never
written again: a delivery applied twice adds nothing, and one that was stopped is
finished by applying it again. The next full build starts from its raw files alone,
which should then hold the delivered reviews too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.operators import bronze, gold, silver
from reviewhouse.plans.jobs import SILVER_REVIEW_SCHEMA, Warehouse
from reviewhouse.sources import add_part, added_parts, read_parts
from reviewhouse.sources.sinks import conform


def add_reviews(warehouse: Warehouse, delivery: str, reviews: DataFrame) -> None:
    """Add raw ``reviews`` to the bronze, silver and gold review tables as ``delivery``.

    Repeated rows and edits each stay, as in a full build. A kept review with an
    invalid date stops the delivery before the review fact changes.
    """
    spark, fmt = warehouse.spark, warehouse.table_format
    lower, middle, upper = (
        warehouse.path(*table) for table in (("bronze", "review"), ("silver", "review"), ("gold", "fact_review"))
    )
    add_part(bronze.bronze_review(reviews, warehouse.cutoff), lower, delivery, fmt=fmt)

    def delivered(path: str, schema) -> DataFrame | None:
        parts = read_parts(spark, path, schema, fmt=fmt)
        stored = parts is not None and delivery in added_parts(spark, path)
        return parts.where(F.col("part") == delivery).drop("part") if stored else None

    if delivery not in added_parts(spark, middle):
        rows = delivered(lower, warehouse.bronze_table("review").schema)
        if rows is None:
            # Bronze was replaced since and holds the delivery among its own rows.
            warehouse.clean_silver("review")
        else:
            add_part(silver.silver_review(rows), middle, delivery, fmt=fmt, partition_by="review_month")
    if delivery not in added_parts(spark, upper):
        rows = delivered(middle, SILVER_REVIEW_SCHEMA)
        if rows is None:
            warehouse.build_gold_table("fact_review")
        else:
            fact = conform(gold.fact_review(rows, warehouse.as_of), schemas.FACT_REVIEW)
            add_part(fact, upper, delivery, fmt=fmt)


def apply_deliveries(warehouse: Warehouse, deliveries: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Add each (name, raw reviews) and report the summary rows that gained reviews from them.

    The values before leave out all of these deliveries, whether they were added
    now or by an earlier call, so a rerun reports the same rows. The summary view is
    brought up to date from stored totals.
    """
    names = []
    for name, reviews in deliveries:
        add_reviews(warehouse, name, reviews)
        names.append(f"delivery-{name}")
    warehouse.summary_view()
    return gold.summary_changes(
        warehouse.review_totals(), warehouse.gold_table("dim_business_data"), F.col("part").isin(names)
    )

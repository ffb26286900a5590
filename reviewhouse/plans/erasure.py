"""Erasing reviewers on request from every layer of a stored warehouse.

Bronze is cleaned first, and the tables that depend on it are built again from
what is left, so they cannot differ from a new build. Every table is checked for
itself: an erasure that was stopped half way is finished by asking again, and one
that finds nothing writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewhouse.operators import erasure
from reviewhouse.plans.jobs import Warehouse
from reviewhouse.session import cut_lineage, release_cut
from reviewhouse.sources import forget_previous

# Tables with reviews, and tables with profiles or counts of their friends. In each
# list the last table is cleaned last and shows whether the ones before it are done.
REVIEW_TABLES = (("bronze", "review"), ("silver", "review"), ("gold", "fact_review"))
PROFILE_TABLES = (("bronze", "user"), ("silver", "user"), ("gold", "fact_user_metrics"), ("gold", "dim_user"))


def _holds(table: DataFrame, ids: DataFrame) -> bool:
    if not erasure.rows_of(table.select("user_id"), ids).isEmpty():
        return True
    return "friends" in table.columns and not erasure.named_friends(table.select("friends"), ids).isEmpty()


def erase_reviewers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Remove the reviewers in ``requests`` (user_id) and report ``rows_removed`` per stored table.

    Their profiles and reviews go, and so does every mention in other reviewers'
    friend lists. NULLs in ``requests`` are ignored. The summary view reads the
    cleaned tables, and the rows that tables keep from before a refresh go as well.
    """
    spark = warehouse.spark
    ids = cut_lineage(requests.where("user_id is not null").select("user_id").distinct(), "erasure-requests")
    removed = []

    def clean(tables: tuple[tuple[str, str], ...], bronze: Callable[[DataFrame], DataFrame]) -> None:
        before = {table: warehouse.stored_table(*table).count() for table in tables}
        if any(_holds(warehouse.stored_table(*table), ids) for table in tables):
            for layer, name in tables:
                if layer == "bronze":
                    rows = bronze(erasure.without_rows_of(warehouse.bronze_table(name), ids))
                    warehouse.replace_bronze(name, rows)
                    release_cut(rows)
                elif layer == "silver":
                    warehouse.clean_silver(name)
                else:
                    warehouse.build_gold_table(name)
        for table in tables:
            forget_previous(spark, warehouse.path(*table), warehouse.table_format)
        removed.extend((*table, count - warehouse.stored_table(*table).count()) for table, count in before.items())

    clean(REVIEW_TABLES, lambda reviews: reviews)
    clean(PROFILE_TABLES, lambda users: erasure.without_friends(users, ids))
    warehouse.save_load_counts()
    warehouse.summary_view()
    release_cut(ids)
    return spark.createDataFrame(removed, "layer string, table_name string, rows_removed long")

"""Removing reviewers from tables that hold their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import split_trimmed
from reviewhouse.session import cut_lineage

# What an export writes for a reviewer without friends.
NO_FRIENDS = "None"


def _list_key() -> list[Column]:
    """Two hashes that stand for the text of a friend list."""
    return [F.xxhash64("friends").alias("_list"), F.xxhash64(F.lit(1), "friends").alias("_list2")]


def rows_of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``user_id`` is among ``ids``."""
    return table.join(ids, "user_id", "left_semi")


def without_rows_of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` without the rows whose ``user_id`` is among ``ids``; rows without an id stay."""
    return table.join(ids, "user_id", "left_anti")


def named_friends(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Per distinct friend list that names some of ``ids``: its key and those it names."""
    pieces = users.where("friends is not null").select(*_list_key(), F.explode(split_trimmed("friends")).alias("user_id"))
    return pieces.join(ids, "user_id", "left_semi").groupBy("_list", "_list2").agg(F.collect_set("user_id").alias("_named"))


def without_friends(users: DataFrame, ids: DataFrame) -> DataFrame:
    """``users`` with every mention of ``ids`` taken out of the friend lists.

    The other pieces keep their order and repeats. A list of which nothing is left
    becomes ``None``, and a list that names none of ``ids`` stays as it was.
    """
    # Stored, so that the many rows with the same list ("None") can be split over tasks.
    named = cut_lineage(named_friends(users, ids), "named-friends")
    left = F.filter(split_trimmed("friends"), lambda x: ~F.array_contains("_named", x))
    rest = F.when(F.exists(left, lambda x: x != ""), F.array_join(left, ", ")).otherwise(NO_FRIENDS)
    keyed = users.select("*", *_list_key()).join(named, ["_list", "_list2"], "left")
    cleaned = keyed.withColumn("friends", F.when(F.col("_named").isNull(), F.col("friends")).otherwise(rest)).select(*users.columns)
    cleaned._cut_path = named._cut_path
    return cleaned

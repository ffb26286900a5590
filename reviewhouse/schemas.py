"""Declared schemas of the raw inputs and of every stored table.

Raw inputs are always read with these schemas, never inferred, so a file whose
columns do not fit fails the load instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
DT = T.DateType()
TS_NTZ = T.TimestampNTZType()
STR_MAP = T.MapType(S, S)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The eleven compliment counters of a reviewer profile, in export order.
COMPLIMENT_COLUMNS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]

RAW_BUSINESS = struct(
    ("business_id", S),
    ("name", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("postal_code", S),
    ("latitude", D),
    ("longitude", D),
    ("stars", D),
    ("review_count", L),
    ("is_open", L),
    ("attributes", STR_MAP),
    ("categories", S),
    ("hours", STR_MAP),
)

RAW_REVIEW = struct(
    ("review_id", S),
    ("user_id", S),
    ("business_id", S),
    ("stars", D),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("text", S),
    ("date", S),
)

RAW_USER = struct(
    ("user_id", S),
    ("name", S),
    ("review_count", L),
    ("member_since", S),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("elite", S),
    ("friends", S),
    ("fans", L),
    ("average_stars", D),
    *[(c, L) for c in COMPLIMENT_COLUMNS],
)

RAW_STATE = struct(("Name", S), ("Abbreviation", S), ("Region", S))

# Bronze keeps the warehouse fields of each raw input, in this order.
BRONZE_BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "attributes", "categories", "hours",
]
BRONZE_REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool",
]
BRONZE_USER_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "friends", "useful", "funny", "cool",
    "fans", "elite", "average_stars", *COMPLIMENT_COLUMNS,
]
BRONZE_STATE_COLUMNS = ["Name", "Abbreviation", "Region"]

SILVER_BUSINESS = struct(
    ("business_id", S),
    ("state", S),
    ("name", S),
    ("categories", T.ArrayType(S, True)),
    ("city", S),
    ("stars", D),
    ("review_count", L),
)
SILVER_STATE = struct(("state", S), ("state_name", S), ("region", S))
SILVER_REVIEW_COLUMNS = BRONZE_REVIEW_COLUMNS + ["review_month"]

# Gold tables: declared types that every write is cast to.
DIM_STATE_MAPPING = struct(("state_id", L), ("state", S), ("state_name", S), ("region_name", S))
DIM_CATEGORY = struct(("category_id", L), ("category_name", S))
BRIDGE_BUSINESS_CATEGORY = struct(("business_id", S), ("category_id", L))
DIM_BUSINESS_DATA = struct(("business_id", S), ("name", S), ("city", S), ("state", S))
DIM_USER = struct(
    ("user_id", S), ("name", S), ("member_since", DT), ("elite", S), ("friends", S)
)
FACT_BUSINESS_DATA = struct(
    ("business_id", S), ("stars", D), ("review_count", L), ("create_date", DT)
)
FACT_USER_METRICS = struct(
    ("user_id", S),
    ("review_count", L),
    ("average_stars", D),
    ("useful_votes", L),
    ("funny_votes", L),
    ("cool_votes", L),
    ("fans", L),
    ("compliment_total", L),
    ("friends_count", L),
    ("is_elite", B),
    ("elite_year_count", L),
    ("create_date", DT),
)
FACT_REVIEW = struct(
    ("review_id", S),
    ("user_id", S),
    ("business_id", S),
    ("stars", D),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("review_text", S),
    ("review_date", DT),
    ("review_year", L),
    ("review_yearmonth", S),
    ("create_date", DT),
)
BUSINESS_PERFORMANCE_SUMMARY = struct(
    ("business_id", S),
    ("name", S),
    ("city", S),
    ("state", S),
    ("total_reviews", L),
    ("avg_rating", D),
    ("total_useful_votes", L),
)

GOLD_SCHEMAS = {
    "dim_state_mapping": DIM_STATE_MAPPING,
    "dim_category": DIM_CATEGORY,
    "bridge_business_category": BRIDGE_BUSINESS_CATEGORY,
    "dim_business_data": DIM_BUSINESS_DATA,
    "dim_user": DIM_USER,
    "fact_business_data": FACT_BUSINESS_DATA,
    "fact_user_metrics": FACT_USER_METRICS,
    "fact_review": FACT_REVIEW,
}

"""Nearest neighbours on the globe, and each business's nearest competitor.

Places are points on a sphere around the origin, where neither the poles nor the
date line are special. Places of a group are put in an order in which successive
ones lie close together. The distance to a neighbour in that order limits how
far away the nearest place can be, so each place is compared only with those in
the grid cells within that distance, on a grid of about that width. A crowded
city therefore uses a fine grid and a lonely place a coarse one, and a group of
any size is never compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.operators.keys import with_sequence_id
from reviewhouse.session import cut_lineage, release_cut

EARTH_RADIUS_KM = 6371.0
# The finest grid has cells of about a centimetre.
FINEST_LEVEL = 30
# The search widens by this factor when a ring holds nothing but the business's own places.
WIDENING = 4.0
# Room for rounding errors, as a share and in radii of the globe.
_SLACK = (1 + 1e-9, 1e-12)
# Shifts and masks that put two zero bits between the lowest 21 bits of a number.
_SPREAD = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    up = F.sin(F.radians(lat2 - lat1) / 2)
    along = F.sin(F.radians(lon2 - lon1) / 2)
    share = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), share)))


def _point() -> dict[str, Column]:
    """Coordinates from 0 to 2 of a position on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1}


def _chord(a: str, b: str) -> Column:
    return F.sqrt(sum((F.pow(F.col(f"{a}.{c}") - F.col(f"{b}.{c}"), F.lit(2)) for c in "xyz"), F.lit(0.0)))


def _curve_position() -> Column:
    """The bits of all three coordinates interleaved: places close in this order are close on the globe."""
    code = F.lit(0).cast("long")
    for offset, axis in enumerate("xyz"):
        bits = F.least(F.floor(F.col(axis) * (1 << 20)), F.lit((1 << 21) - 1)).cast("long")
        for shift, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        code = code.bitwiseOR(F.shiftleft(bits, offset))
    return code


def _other_id(own: str, place: str) -> Column:
    """The smallest id at a place that is not the given one; NULL when there is none."""
    return F.when(F.col(f"{place}.first_id") != F.col(own), F.col(f"{place}.first_id")).otherwise(F.col(f"{place}.second_id"))


def _first_radius(places: DataFrame) -> DataFrame:
    """Lone businesses (``here``) with a radius that holds another one, if a neighbour in curve order tells."""
    numbered = with_sequence_id(places, ["grp", "curve", "latitude", "longitude"], "at")
    here = numbered.select("grp", "at", F.struct(*places.columns).alias("here"))
    searching = here.where("here.second_id is null")
    for name, step in (("before", 1), ("after", -1)):
        neighbour = here.select("grp", (F.col("at") + step).alias("at"), F.col("here").alias(name))
        searching = searching.join(neighbour, ["grp", "at"], "left")
    chords = {name: _chord("here", name) for name in ("before", "after")}
    certain = [F.when(_other_id("here.first_id", name).isNotNull(), chord) for name, chord in chords.items()]
    # Neighbours that are only other places of the same business give no limit, but a width to begin with.
    guess = F.lit(WIDENING) * F.greatest(*chords.values())
    with_radius = searching.select("grp", "at", "here", F.coalesce(F.least(*certain), guess).alias("radius"))
    found = cut_lineage(with_radius.where("radius is not null"), "search-radius")
    release_cut(numbered)
    return found


def _candidates(searching: DataFrame, places: DataFrame) -> DataFrame:
    """Each searching place (``here``) with the places of its group in the grid cells around it (``there``)."""
    radius = F.col("radius") * _SLACK[0] + _SLACK[1]
    level = F.greatest(F.lit(0), F.least(F.lit(FINEST_LEVEL), F.floor(1 - F.log2(radius)))).cast("int")
    rings = searching.withColumns({"reach": radius, "level": level})
    # At most thirty levels, so the driver can hold those in use.
    levels = [r.level for r in rings.select("level").distinct().collect()]

    def cell(value: Column) -> Column:
        return F.floor(value * F.pow(F.lit(2.0), F.col("level") - 1)).cast("long")

    # Both sides repeat places many times, so they carry only what the distance needs. Cells whose
    # hashes are equal only add places to compare.
    hashed = F.xxhash64("level", "cell_x", "cell_y", "cell_z").alias("cell")
    looking = rings.select("grp", "at", "here", "reach", "level")
    for axis in "xyz":
        middle = F.col(f"here.{axis}")
        looking = looking.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(middle - F.col("reach")), cell(middle + F.col("reach")))))
    here = F.struct("here.latitude", "here.longitude", "here.first_id").alias("here")
    there = places.select("*", F.explode(F.array(*map(F.lit, levels or [0]))).alias("level"))
    there = there.withColumns({f"cell_{axis}": cell(F.col(axis)) for axis in "xyz"})
    place = F.struct("latitude", "longitude", "first_id", "second_id").alias("there")
    return looking.select("grp", hashed, "at", "reach", here).join(there.select("grp", hashed, place), ["grp", "cell"])


def _within_radius(searching: DataFrame, places: DataFrame) -> DataFrame:
    """``searching`` with ``best``: distance and id of the nearest other business within the radius, or NULL."""
    km = distance_km(*[F.col(f"{side}.{c}") for side in ("here", "there") for c in ("latitude", "longitude")])
    best = (
        _candidates(searching, places)
        .select("grp", "at", "reach", km.alias("km"), _other_id("here.first_id", "there").alias("other"))
        .where(F.col("other").isNotNull() & (2 * F.sin(F.col("km") / (2 * EARTH_RADIUS_KM)) <= F.col("reach")))
        .groupBy("grp", "at")
        .agg(F.min(F.struct("km", "other")).alias("best"))
    )
    return searching.join(best, ["grp", "at"], "left")


def nearest_others(members: DataFrame) -> DataFrame:
    """(id, other_id, km): the nearest other id that shares a group, the smaller one when equally near.

    ``members`` has grp, id, latitude and longitude, none of them NULL. An id may
    have several places and groups; its smallest distance counts. Ids without any
    other in their groups do not appear.
    """
    named = cut_lineage(members.select("grp", "id", "latitude", "longitude").distinct(), "named-members")
    # Numbers in the order of the ids stand for them until the end: every step shuffles them.
    numbered = with_sequence_id(named.select("id").distinct(), ["id"], "number")
    names = cut_lineage(numbered.select("number", "id"), "member-names")
    members = cut_lineage(named.join(names, "id").select("grp", F.col("number").alias("id"), "latitude", "longitude"), "members")
    release_cut(named, numbered)
    place = ["grp", "latitude", "longitude"]
    order = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    places = cut_lineage(
        members.withColumn("nth", order)
        .where("nth <= 2")
        .groupBy(*place)
        .agg(F.min("id").alias("first_id"), F.max(F.when(F.col("nth") == 2, F.col("id"))).alias("second_id"))
        .withColumns(_point())
        .withColumn("curve", _curve_position()),
        "places",
    )
    shared = places.where("second_id is not null").select(*place, F.struct("first_id", "second_id").alias("there"))
    found = members.join(shared, place).select("id", _other_id("id", "there").alias("other_id"), F.lit(0.0).alias("km"))
    searching, steps = _first_radius(places), []
    while True:
        steps.append(searching)
        searched = cut_lineage(_within_radius(searching, places), "nearest")
        steps.append(searched)
        found = found.unionByName(
            searched.where("best is not null").select(F.col("here.first_id").alias("id"), F.col("best.other").alias("other_id"), F.col("best.km").alias("km"))
        )
        # No two places are further apart than two radii of the globe.
        searching = searched.where("best is null and radius < 2").drop("best").withColumn("radius", F.col("radius") * WIDENING)
        if searching.isEmpty():
            break
    best = found.groupBy("id").agg(F.min(F.struct("km", "other_id")).alias("best"))
    own, other = names.toDF("number", "name"), names.toDF("other_number", "other_name")
    pairs = best.select(F.col("id").alias("number"), F.col("best.other_id").alias("other_number"), "best.km")
    known = pairs.join(own, "number").join(other, "other_number")
    result = cut_lineage(known.select(F.col("name").alias("id"), F.col("other_name").alias("other_id"), "km"), "nearest-others")
    release_cut(members, names, places, *steps)
    return result


def nearest_competitor(bronze_business: DataFrame, bridge: DataFrame, categories: DataFrame, fact_business: DataFrame) -> DataFrame:
    """Per open business the closest other business that shares a named category, with both ratings."""
    named = categories.where("category_name != ''").select("category_id")
    linked = bridge.join(named, "category_id", "left_semi").select("business_id", F.col("category_id").alias("grp"))
    places = bronze_business.where("latitude is not null and longitude is not null").select("business_id", "latitude", "longitude")
    members = linked.distinct().join(places.distinct(), "business_id").withColumnRenamed("business_id", "id")
    stars = fact_business.select("business_id", "stars")
    return (
        nearest_others(members)
        .select(F.col("id").alias("business_id"), F.col("other_id").alias("competitor_id"), F.col("km").alias("distance_km"))
        .join(stars, "business_id", "left")
        .join(stars.select(F.col("business_id").alias("competitor_id"), F.col("stars").alias("competitor_stars")), "competitor_id", "left")
        .select("business_id", "competitor_id", "distance_km", "stars", "competitor_stars")
    )

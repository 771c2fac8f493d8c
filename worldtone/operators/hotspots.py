"""Where on Earth the news piles up: areas of densely packed events, whatever borders they cross.

Events are summed up per coordinate, and coordinates are compared in boxes. All pairs of two boxes are near
if the boxes' farthest corners are, and none are if the boxes are too far apart; only boxes between the two are
split further, down to single coordinates. So a dense city costs no comparison of all its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import double_field, field
from ..sources.events import ACTION_LAT, ACTION_LON
from .geocode import usable_point
from .joins import join_checked, materialize
from .news import latest_events

#: Events at most this many degrees apart are near each other.
NEAR = 0.5
#: A dense event has at least this many events near it, and at least one in so many of all events.
LEAST_EVENTS, LEAST_PART = 3, 1000
#: Side of the first boxes in degrees (all points of one are near each other), and how many boxes away a near point can be.
SIDE, REACH = 0.25, 3
#: Boxes are split into SPLIT x SPLIT smaller ones, up to FINEST times. Then come single coordinates.
SPLIT, FINEST = 4, 5
SINGLE = FINEST + 1
#: Boxes are no longer split once their coordinates make no more pairs than this.
FEW_PAIRS = 5_000_000
#: Coordinates beyond this are no places. Events there only count towards the number of all events.
FARTHEST = 1e12


def corner(degrees: str, level: int) -> Column:
    """The lower edge of the box that holds a coordinate; sides are powers of two, so edges are exact."""
    if level == SINGLE:
        return F.col(degrees)
    side = F.lit(SIDE / SPLIT ** level)
    return F.floor(F.col(degrees) / side) * side


def boxes(spots: DataFrame, above: int, level: int, name: str) -> DataFrame:
    """The boxes of one level with their number of events and true extent; columns start with ``name``.

    ``{name}_lat`` and ``{name}_lon`` are the box of level ``above`` that a box lies in.
    """
    keys = [corner("lat", above).alias(f"{name}_lat"), corner("lon", above).alias(f"{name}_lon"),
            corner("lat", level).alias(f"{name}_box_lat"), corner("lon", level).alias(f"{name}_box_lon")]
    return spots.groupBy(*keys).agg(
        F.sum("n").alias(f"{name}_n"), F.count(F.lit(1)).alias(f"{name}_spots"),
        *[how(c).alias(f"{name}_{end}_{c}") for c in ("lat", "lon") for how, end in ((F.min, "low"), (F.max, "high"))])


def distance(lat: Column, lon: Column) -> Column:
    return F.sqrt(lat * lat + lon * lon)


def compare(pairs: DataFrame, spots: DataFrame, above: int, level: int) -> DataFrame:
    """The smaller boxes in ``pairs`` of boxes, without those too far apart; ``near`` if all their coordinates are near each other."""
    both = pairs.join(boxes(spots, above, level, "a"), ["a_lat", "a_lon"]).join(boxes(spots, above, level, "b"), ["b_lat", "b_lon"])
    gaps = {c: (F.col(f"b_low_{c}") - F.col(f"a_high_{c}"), F.col(f"a_low_{c}") - F.col(f"b_high_{c}")) for c in ("lat", "lon")}
    spans = {c: (F.col(f"b_high_{c}") - F.col(f"a_low_{c}"), F.col(f"a_high_{c}") - F.col(f"b_low_{c}")) for c in ("lat", "lon")}
    least = distance(*[F.greatest(F.lit(0.0), *gaps[c]) for c in ("lat", "lon")])
    most = distance(*[F.greatest(*spans[c]) for c in ("lat", "lon")])
    carried = [c for c in pairs.columns if c not in ("a_lat", "a_lon", "b_lat", "b_lon")]
    return both.filter(least <= NEAR).select(
        *carried, *[F.col(f"{name}_box_{c}").alias(f"{name}_{c}") for name in "ab" for c in ("lat", "lon")],
        "b_n", (F.col("a_spots") * F.col("b_spots")).alias("work"), (most <= NEAR).alias("near"))


def neighbours(spots: DataFrame) -> DataFrame:
    """Every first box with all boxes that may hold points near its own, itself included."""
    steps = F.array(*[F.lit(k * SIDE) for k in range(-REACH, REACH + 1)])
    found = spots.select(corner("lat", 0).alias("a_lat"), corner("lon", 0).alias("a_lon")).distinct()
    return (found.withColumn("b_lat", F.explode(steps)).withColumn("b_lon", F.explode(steps))
            .withColumns({"b_lat": F.col("a_lat") + F.col("b_lat"), "b_lon": F.col("a_lon") + F.col("b_lon")}))


def next_level(level: int, work: int, few_pairs: int) -> int:
    return SINGLE if work <= few_pairs else level + 1


def dense_spots(spots: DataFrame, least: int, few_pairs: int = FEW_PAIRS) -> DataFrame:
    """The rows of ``spots`` (``lat``, ``lon``, ``n``) with at least ``least`` events near them."""
    pairs, above, level, found = neighbours(spots).withColumn("before", F.lit(0).cast("long")), 0, 0, []
    box = ["a_lat", "a_lon"]
    while True:
        compared = materialize(compare(pairs, spots, above, level), "compared")
        unsure = ~F.col("near")
        counts = materialize(compared.groupBy(*box).agg(
            (F.max("before") + F.coalesce(F.sum(F.when(F.col("near"), F.col("b_n"))), F.lit(0))).alias("sure"),
            F.coalesce(F.sum(F.when(unsure, F.col("b_n"))), F.lit(0)).alias("maybe"), F.sum(F.when(unsure, F.col("work"))).alias("work")), "near_counts")
        dense = counts.filter(F.col("sure") >= least).select(F.col("a_lat").alias("_lat"), F.col("a_lon").alias("_lon"))
        found.append(join_checked(spots.withColumns({"_lat": corner("lat", level), "_lon": corner("lon", level)}), dense, ["_lat", "_lon"], "left_semi")
                     .select(*spots.columns))
        undecided = counts.filter((F.col("sure") < least) & (F.col("sure") + F.col("maybe") >= least))
        work = undecided.agg(F.sum("work")).first()[0]
        if not work:
            break
        pairs = compared.filter(unsure).select(*box, "b_lat", "b_lon").join(undecided.select(*box, F.col("sure").alias("before")), box)
        above, level = level, next_level(level, work, few_pairs)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def linked_boxes(dense: DataFrame, few_pairs: int = FEW_PAIRS) -> list[tuple]:
    """Pairs of first boxes, as (lat, lon, lat, lon), that hold coordinates near each other."""
    ends = ["a_lat", "a_lon", "b_lat", "b_lon"]
    pairs, above, level, found = neighbours(dense).filter("struct(a_lat, a_lon) < struct(b_lat, b_lon)").withColumn("link", F.struct(*ends)), 0, 0, []
    while True:
        compared = materialize(compare(pairs, dense, above, level), "compared")
        links = materialize(compared.groupBy("link").agg(F.max("near").alias("near"), F.sum("work").alias("work")), "links")
        found += [tuple(row) for row in links.filter("near").select("link.*").collect()]
        undecided = links.filter("not near")
        work = undecided.agg(F.sum("work")).first()[0] if level < SINGLE else None
        if not work:
            return found
        pairs = compared.select("link", *ends).join(undecided.select("link"), "link")
        above, level = level, next_level(level, work, few_pairs)


def components(nodes: list[tuple], links: list[tuple]) -> list[int]:
    """A number for each node that it shares with all nodes it is linked to."""
    number = {node: i for i, node in enumerate(nodes)}
    root = list(range(len(nodes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for *a, c, d in links:
        root[top(number[tuple(a)])] = top(number[c, d])
    return [top(i) for i in range(len(nodes))]


def hotspots(events: DataFrame, few_pairs: int = FEW_PAIRS) -> DataFrame:
    """Chains of dense events, each near the next, of ``events`` (``event_id``, ``lat``, ``lon``, ``tone``, ``impact``).

    Columns: ``hotspot`` (its lowest event id), ``n``, and the means of ``lat``, ``lon``, ``tone`` and ``impact``.
    Distances are straight in degrees, without a wrap at +-180; events at the same coordinates count separately.
    Every dense event has a thousandth of all events around it, so dense events lie in at most 100,000 of
    the first boxes, however many events there are. Only the links between these boxes reach the driver.
    """
    sums = [F.sum("n").alias("n"), F.min("event_id").alias("event_id"), *[F.sum(c).alias(c) for c in ("sum_lat", "sum_lon", "tone", "impact")]]
    spots = materialize(events.withColumns({"n": F.lit(1), "sum_lat": F.col("lat"), "sum_lon": F.col("lon")}).groupBy("lat", "lon").agg(*sums), "spots")
    least = max(LEAST_EVENTS, -(-(spots.agg(F.sum("n")).first()[0] or 0) // LEAST_PART))
    places = spots.filter((F.abs("lat") <= FARTHEST) & (F.abs("lon") <= FARTHEST))
    dense = materialize(dense_spots(places, least, few_pairs), "dense")
    parts = materialize(dense.groupBy(corner("lat", 0).alias("box_lat"), corner("lon", 0).alias("box_lon")).agg(*sums), "dense_boxes")
    nodes = [tuple(row) for row in parts.select("box_lat", "box_lon").collect()]
    numbers = components(nodes, linked_boxes(dense, few_pairs))
    members = events.sparkSession.createDataFrame([(*node, i) for node, i in zip(nodes, numbers)], "box_lat double, box_lon double, part int")
    return parts.join(F.broadcast(members), ["box_lat", "box_lon"]).groupBy("part").agg(*sums).select(
        F.col("event_id").alias("hotspot"), "n", (F.col("sum_lat") / F.col("n")).alias("lat"), (F.col("sum_lon") / F.col("n")).alias("lon"),
        (F.col("tone") / F.col("n")).alias("tone"), (F.col("impact") / F.col("n")).alias("impact"))


def news_hotspots(lines: DataFrame) -> DataFrame:
    """The hotspots of all events that name a location."""
    events = latest_events(lines, lat=double_field(field("fields", ACTION_LAT)), lon=double_field(field("fields", ACTION_LON)))
    return hotspots(events.filter(usable_point()).select("event_id", "lat", "lon", "tone", "impact"))

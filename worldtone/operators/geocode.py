"""Reverse geocoding as an exact nearest-neighbour join on a grid and a tree of cells.

A point takes the country of the gazetteer place with the least Euclidean
distance in degrees, sqrt(dlat^2 + dlon^2), with no wrap at +-180 and no
cut-off; ties go to the lowest ``place_id``.

Plan:

1. a grid is sized from the places alone, so that its cells mostly hold few places;
2. each distinct point equi-joins the places in the 3x3 block of cells around it,
   and its best candidate is accepted when its distance is below the cell side:
   every place outside the block is at least that far away; points without such a
   candidate try two grids of wider cells;
3. the other points (far from all places, or among very many) descend a tree of
   nested place cells, keeping only cells that can hold their nearest place.

So neither an odd coordinate nor a dense cluster makes a point meet all places.
Places sharing exact coordinates collapse to the lowest ``place_id`` first, as
only it can win.

Records that only need country codes are not shuffled: their points look into
blocks of places that are broadcast, and only the few points that no block
settles descend the tree (see :func:`geocode_records`).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import double_field, field, is_finite
from ..sources.events import RAW_FIELDS, ROLES, with_fields
from .joins import (DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, is_small, join_checked,
                    materialize, measure)

#: The search grid's cells mostly hold up to this many places.
MAX_PLACES_PER_CELL = 8
#: A point meets at most this many places in the grid; fuller blocks are left to the tree.
MAX_PLACES_PER_BLOCK = 128
#: Points far from the places around them look into so many grids, each with cells four times as wide, before the tree.
GRIDS = 3
#: Cell sides are powers of four, so that cells nest exactly; this is the smallest exponent (about 1e-6 degrees).
FINEST = -10
#: The tree starts at the smallest cells of which there are up to this many.
TOP_CELLS = 16
_SAFETY = 1.0 - 1e-9


def coordinate_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(keys..., role, lat, lon) for records with at least 61 fields; null when not a number."""
    keys = [c for c in lines.columns if c != line_col]
    rec = with_fields(lines, line_col).filter(F.size("fields") >= RAW_FIELDS)
    roles = F.array(*[F.struct(F.lit(role).alias("role"),
                               double_field(field("fields", la)).alias("lat"),
                               double_field(field("fields", lo)).alias("lon"))
                      for role, la, lo, _ in ROLES])
    return rec.select(*keys, F.inline(roles))


def usable_point(lat: str = "lat", lon: str = "lon") -> F.Column:
    """Both coordinates are finite numbers."""
    return is_finite(F.col(lat)) & is_finite(F.col(lon))


def _cell(c: float, lat: str, lon: str) -> list:
    return [F.floor(F.col(lat) / F.lit(c)).alias("ci"), F.floor(F.col(lon) / F.lit(c)).alias("cj")]


def prepare_places(places: DataFrame, id_col: str = "place_id", code_col: str = "country_code") -> DataFrame:
    """Usable places with one row per exact coordinate (lowest place_id wins a shared spot)."""
    pl = places.select(F.col(id_col).alias("place_id"), F.col("lat").alias("plat"),
                       F.col("lon").alias("plon"), F.col(code_col).alias("country_code"))
    pl = pl.filter(usable_point("plat", "plon") & F.col("place_id").isNotNull())
    return (pl.groupBy("plat", "plon")
            .agg(F.min(F.struct("place_id", "country_code")).alias("p"))
            .select("plat", "plon", "p.place_id", "p.country_code"))


def _cell_sizes(places: DataFrame) -> list:
    """Per cell side, from small to large: number of used cells, and the 90th percentile and maximum of their places."""
    reach = places.agg(F.max(F.greatest(F.abs("plat"), F.abs("plon")))).first()[0]
    coarsest = min(max(math.ceil(math.log(max(reach, 1.0), 4)), 1), 26)
    sides = F.array(*[F.lit(4.0 ** k) for k in range(FINEST, coarsest + 1)])
    cells = places.select(F.explode(sides).alias("c"), "plat", "plon")
    used = cells.groupBy("c", F.floor(F.col("plat") / F.col("c")), F.floor(F.col("plon") / F.col("c"))).count()
    return (used.groupBy("c").agg(F.count(F.lit(1)).alias("cells"), F.percentile_approx("count", 0.9).alias("usual"),
                                  F.max("count").alias("most")).orderBy("c").collect())


def _search_sizes(sizes: list) -> list:
    """The sizes of the search grids: the largest whose cells mostly hold few places, then wider ones."""
    first = max((i for i, s in enumerate(sizes) if s["usual"] <= MAX_PLACES_PER_CELL), default=0)
    return sizes[first:first + GRIDS]


def _block(pl: DataFrame, c: float, reach: tuple = (-1, 0, 1)) -> DataFrame:
    """One row per cell with the ``places`` in the block of cells around it; blocks that hold too many are left out.

    ``reach`` says to which cells a place belongs besides its own; by default, blocks have 3x3 cells.
    """
    offsets = F.array(*[F.lit(d) for d in reach])
    block = (pl.select("place_id", "plat", "plon", "country_code", *_cell(c, "plat", "plon"))
             .withColumn("di", F.explode(offsets)).withColumn("dj", F.explode(offsets))
             .select("place_id", "plat", "plon", "country_code",
                     (F.col("ci") + F.col("di")).alias("ci"), (F.col("cj") + F.col("dj")).alias("cj")))
    few = block.groupBy("ci", "cj").count().filter(F.col("count") <= MAX_PLACES_PER_BLOCK).select("ci", "cj")
    return (block.join(few, ["ci", "cj"], "left_semi").groupBy("ci", "cj")
            .agg(F.collect_list(F.struct("plat", "plon", "place_id", "country_code")).alias("places")))


def _best_in_blocks(points: DataFrame, pl: DataFrame, sides: list[float], broadcast: bool) -> DataFrame:
    """(lat, lon, near, dist, place_id, country_code) of the nearest place in the 3x3 blocks around each point.

    The ``sides`` ascend; only points whose best candidate may not be the nearest place (``near`` is
    false) look into the next larger block. The minimum of (dist, place_id, country_code) orders by
    distance, then by the lowest place_id. A point meets one row that holds all places of its block,
    so its candidates are compared where they are and never become rows to be sorted. A point
    without any candidate keeps a null distance.
    """
    def candidate(place: F.Column) -> F.Column:
        dlat, dlon = F.col("lat") - place["plat"], F.col("lon") - place["plon"]
        return F.struct(F.sqrt(dlat * dlat + dlon * dlon).alias("dist"), place["place_id"].alias("place_id"),
                        place["country_code"].alias("country_code"))

    best = points.select("lat", "lon", F.lit(False).alias("near"),
                         F.lit(None).cast("struct<dist:double,place_id:bigint,country_code:string>").alias("b"))
    for c in sides:
        block = _block(pl, c)
        ci, cj = _cell(c, "lat", "lon")
        cells = best.select("*", F.when(~F.col("near"), ci).alias("ci"), cj)  # found points match no block
        best = (cells.join(F.broadcast(block) if broadcast else block, ["ci", "cj"], "left")
                .select("lat", "lon", "near", "b", F.array_min(F.transform("places", candidate)).alias("new"))
                .select("lat", "lon", (F.col("near") | F.coalesce(F.col("new.dist") < F.lit(c * _SAFETY), F.lit(False))).alias("near"),
                        F.coalesce("new", "b").alias("b")))
    return best.select("lat", "lon", "near", "b.dist", "b.place_id", "b.country_code")


def _tree_level(pl: DataFrame, parent: float | None, side: float | None) -> DataFrame:
    """Cells of one side (None: single places) with their parent cell, bounding box and lowest place."""
    up = _cell(parent, "plat", "plon") if parent else [F.lit(0).cast("bigint").alias("ci"), F.lit(0).cast("bigint").alias("cj")]
    own = _cell(side, "plat", "plon") if side else [F.lit(0).cast("bigint").alias("ci"), F.lit(0).cast("bigint").alias("cj")]
    rows = pl.select(*[c.alias(n) for c, n in zip(up, ("pi", "pj"))], *[c.alias(n) for c, n in zip(own, ("ni", "nj"))],
                     "plat", "plon", F.struct("place_id", "country_code").alias("place"))
    if side is None:
        return rows.select("pi", "pj", "ni", "nj", F.col("plat").alias("south"), F.col("plat").alias("north"),
                           F.col("plon").alias("west"), F.col("plon").alias("east"), "place")
    return rows.groupBy("pi", "pj", "ni", "nj").agg(
        F.min("plat").alias("south"), F.max("plat").alias("north"), F.min("plon").alias("west"),
        F.max("plon").alias("east"), F.min("place").alias("place"))


def _descend(points: DataFrame, pl: DataFrame, sizes: list, n_places: int, max_broadcast_rows: int) -> DataFrame:
    """The nearest place of each point by a descent through nested cells of places.

    At each level a point keeps the cells that may hold its nearest place: those
    whose box begins no farther away than the end of the best box. Rounding is
    monotone, so bounds computed like distances hold exactly. If both bounds of a box are
    equal, all its places are equally far and the lowest one stands for them; a
    point keeps one such box, so far points that tie with many places stay cheap.
    Single places are such boxes, which leaves one row per point in the end.
    """
    top = next((i for i, s in enumerate(sizes) if s["cells"] <= TOP_CELLS), len(sizes) - 1)
    bottom = max((i for i, s in enumerate(sizes[:top + 1]) if s["most"] <= MAX_PLACES_PER_CELL), default=0)
    levels = [(s["c"], s["cells"]) for s in reversed(sizes[bottom:top + 1])] + [(None, n_places)]
    point = Window.partitionBy("lat", "lon")
    pairs = points.select("lat", "lon", F.lit(0).cast("bigint").alias("pi"), F.lit(0).cast("bigint").alias("pj")).repartition("lat", "lon")
    parent = None
    for side, rows in levels:
        level = _tree_level(pl, parent, side)
        pairs = pairs.join(F.broadcast(level) if rows <= max_broadcast_rows else level, ["pi", "pj"])
        near = [F.greatest(F.col(low) - F.col(x), F.col(x) - F.col(high), F.lit(0.0))
                for x, low, high in (("lat", "south", "north"), ("lon", "west", "east"))]
        far = [F.greatest(F.abs(F.col(x) - F.col(low)), F.abs(F.col(x) - F.col(high)))
               for x, low, high in (("lat", "south", "north"), ("lon", "west", "east"))]
        bounds = pairs.select("lat", "lon", "ni", "nj", "place", *[
            F.sqrt(a * a + b * b).alias(name) for name, (a, b) in (("near", near), ("dist", far))])
        even = F.when(F.col("near") == F.col("dist"), F.struct("dist", "place"))
        kept = bounds.withColumns({"best": F.min("dist").over(point), "even": even, "first": F.min(even).over(point)}).filter(
            (F.col("near") <= F.col("best")) & (F.col("even").isNull() | (F.col("even") == F.col("first"))))
        pairs = kept.select("lat", "lon", F.col("ni").alias("pi"), F.col("nj").alias("pj"), "dist", "place")
        parent = side
        if side is not None:
            pairs = pairs.drop("dist", "place")
    return pairs.select("lat", "lon", "dist", "place.place_id", "place.country_code")


def nearest_places(points: DataFrame, places: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(lat, lon, place_id, country_code, dist) for every distinct usable point of ``points``.

    The result is a union of two written tables, so it can be measured and
    joined without recomputing the search.
    """
    pts = materialize(points.select("lat", "lon").filter(usable_point()).distinct(), "points")
    pl = materialize(prepare_places(places), "places")
    n_places, place_bytes = measure(pl)
    columns = ["lat", "lon", "place_id", "country_code", "dist"]
    if n_places == 0:
        return pts.sparkSession.createDataFrame([], "lat double, lon double, place_id bigint, country_code string, dist double")
    sizes = _cell_sizes(pl)
    sides = [s["c"] for s in _search_sizes(sizes)]
    small = 9 * n_places <= max_broadcast_rows and 9 * len(sides) * place_bytes <= DEFAULT_BROADCAST_BYTES
    best = materialize(_best_in_blocks(pts, pl, sides, small), "nearest")
    found, pending = best.filter("near").select(*columns), best.filter(~F.col("near"))
    if pending.isEmpty():
        return found
    rest = materialize(_descend(pending, pl, sizes, n_places, max_broadcast_rows), "nearest")
    return found.unionByName(rest.select(*columns))


def nearest_country(lines: DataFrame, places: DataFrame, line_col: str = "line") -> DataFrame:
    """Nearest place and its country for every distinct event coordinate."""
    pairs = coordinate_pairs(lines, line_col)
    return nearest_places(pairs, places).select("lat", "lon", "place_id", "country_code")


def attach_codes(records: DataFrame, lookup: DataFrame, roles=ROLES,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``<role>_cc`` from a written lookup for each role's (``<role>_lat``, ``<role>_lon``); '' if none.

    A lookup within the broadcast limits is broadcast to three joins. A larger one
    would make three shuffles of the wide records, so instead each record gets an
    id, its three coordinates become narrow (id, role, lat, lon) rows, those take
    one salted join with the lookup (a hot coordinate is spread over tasks), are
    regrouped per id, and join back to the records once.
    """
    lk = lookup.select("lat", "lon", "country_code")
    names = [role for role, *_ in roles]
    if is_small(lk, max_broadcast_rows):
        out = records
        for role in names:
            side = lk.select(F.col("lat").alias(f"{role}_lat"), F.col("lon").alias(f"{role}_lon"),
                             F.col("country_code").alias(f"{role}_cc"))
            out = out.join(F.broadcast(side), [f"{role}_lat", f"{role}_lon"], "left")
    else:
        keyed = materialize(records.withColumn("_rid", F.monotonically_increasing_id()), "keyed")
        narrow = keyed.select("_rid", F.inline(F.array(*[
            F.struct(F.lit(role).alias("role"), F.col(f"{role}_lat").alias("lat"),
                     F.col(f"{role}_lon").alias("lon")) for role in names])))
        coded = join_checked(narrow, lk, ["lat", "lon"], "left", max_broadcast_rows=0, materialized=True)
        wide = coded.groupBy("_rid").agg(*[
            F.max(F.when(F.col("role") == role, F.col("country_code"))).alias(f"{role}_cc") for role in names])
        out = keyed.join(wide, "_rid", "left").drop("_rid")
    for role in names:
        out = out.withColumn(f"{role}_cc", F.coalesce(F.col(f"{role}_cc"), F.lit("")))
    return out


def role_coordinates(fields: str = "fields") -> list:
    """(lat, lon) columns of the three located roles of a record."""
    cols = []
    for role, la, lo, _ in ROLES:
        cols += [double_field(field(fields, la)).alias(f"{role}_lat"),
                 double_field(field(fields, lo)).alias(f"{role}_lon")]
    return cols


def _code_blocks(pl: DataFrame, sides: list[float]) -> DataFrame:
    """For each side, blocks of 2x2 cells with the coordinates and country codes of their places, by place_id.

    A place is in four blocks instead of nine, and a block whose places share one code holds it once,
    so the blocks of a large gazetteer stay small enough to be broadcast.
    """
    def of_side(side: float) -> DataFrame:
        ordered = F.array_sort(F.transform("places", lambda p: F.struct(
            p["place_id"].alias("place_id"), F.coalesce(p["country_code"], F.lit("")).alias("code"), p["plat"].alias("lat"), p["plon"].alias("lon"))))
        codes = F.col("_places.code")
        return (_block(pl, side, (-1, 0)).select("ci", "cj", ordered.alias("_places"))
                .select(F.lit(side).alias("_side"), F.col("ci").alias("_ci"), F.col("cj").alias("_cj"),
                        F.col("_places.lat").alias("_lats"), F.col("_places.lon").alias("_lons"),
                        F.when(F.size(F.array_distinct(codes)) == 1, F.slice(codes, 1, 1)).otherwise(codes).alias("_codes")))

    return reduce(DataFrame.unionByName, [of_side(side) for side in sides])


def _codes_in_blocks(records: DataFrame, blocks: DataFrame, sides: list[float]) -> DataFrame:
    """Add ``<role>_cc``, the code of the nearest place if a block proves it to be the nearest, else null.

    A point looks into the block whose middle is closest to it, so each place outside is at least half
    a side away. The blocks are broadcast; records stay where they are. Each best candidate is named
    once, so that it is not searched again for every mention.
    """
    out = records.withColumns({f"{role}_cc": F.lit(None).cast("string") for role, *_ in ROLES})
    for side in sides:
        block = F.broadcast(blocks.filter(F.col("_side") == side).drop("_side"))
        for role, *_ in ROLES:
            lat, lon, code = F.col(f"{role}_lat"), F.col(f"{role}_lon"), F.col(f"{role}_cc")

            def candidate(plat: F.Column, i: F.Column) -> F.Column:
                dlat, dlon = lat - plat, lon - F.get("_lons", i)
                return F.struct(F.sqrt(dlat * dlat + dlon * dlon).alias("dist"), i.alias("i"))

            here = ((F.when(code.isNull(), F.floor(lat / side - 0.5)) == F.col("_ci"))
                    & (F.floor(lon / side - 0.5) == F.col("_cj")))
            too_far = F.struct(F.lit(side / 2 * _SAFETY).alias("dist"), F.lit(-1).alias("i"))
            best = F.least(F.array_min(F.transform("_lats", candidate)), too_far)["i"]
            found = F.get("_codes", F.least(best, F.size("_codes") - 1))
            out = out.join(block, here, "left").withColumn(f"{role}_cc", F.coalesce(code, found)).select(*out.columns)
    return out


def _far_points(coded: DataFrame) -> DataFrame:
    """Distinct usable points of records whose code is still null."""
    points = [F.when(F.col(f"{role}_cc").isNull(), F.struct(F.col(f"{role}_lat").alias("lat"), F.col(f"{role}_lon").alias("lon")))
              for role, *_ in ROLES]
    return coded.select(F.explode(F.array(*points)).alias("p")).select("p.lat", "p.lon").filter(usable_point()).distinct()


def geocode_records(records: DataFrame, places: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, stage: bool = True) -> DataFrame:
    """Given records with ``<role>_lat/_lon`` columns, add the three nearest-place codes.

    A gazetteer hardly grows while records do, so its places go to the records: each record finds its
    codes in broadcast blocks of places, and only points far from all places, or among very many, are
    collected and searched by the tree. If the blocks are too large to be broadcast, the distinct points
    are searched and their codes joined back. With ``stage`` the records are written once, so the lines
    behind them are parsed once for both steps.
    """
    pl = materialize(prepare_places(places), "places")
    sizes = [] if pl.isEmpty() else _cell_sizes(pl)
    sides = [_search_sizes(sizes)[0]["c"] * 2.0 ** k for k in range(GRIDS)] if sizes else []
    blocks = materialize(_code_blocks(pl, sides), "blocks") if sides else None
    if blocks is None or not is_small(blocks, GRIDS * max_broadcast_rows, GRIDS * DEFAULT_BROADCAST_BYTES):
        return _geocode_by_lookup(records, places, max_broadcast_rows, stage)
    coded = _codes_in_blocks(records, blocks, sides)
    if stage:
        coded = materialize(coded, "records")
    codes = [f"{role}_cc" for role, *_ in ROLES]
    far = materialize(_far_points(coded), "points")
    if far.isEmpty():
        return coded.withColumns({c: F.coalesce(c, F.lit("")) for c in codes})
    lookup = materialize(_descend(far, pl, sizes, pl.count(), max_broadcast_rows), "nearest")
    open_code = reduce(Column.__or__, [F.col(f"{role}_cc").isNull() & F.coalesce(usable_point(f"{role}_lat", f"{role}_lon"), F.lit(False))
                                       for role, *_ in ROLES])
    rest = attach_codes(coded.filter(open_code).withColumnsRenamed({c: f"_{c}" for c in codes}), lookup,
                        max_broadcast_rows=max_broadcast_rows)
    rest = rest.withColumns({c: F.coalesce(f"_{c}", c) for c in codes}).select(*coded.columns)
    return coded.filter(~open_code).withColumns({c: F.coalesce(c, F.lit("")) for c in codes}).unionByName(rest)


def _geocode_by_lookup(records: DataFrame, places: DataFrame, max_broadcast_rows: int, stage: bool) -> DataFrame:
    """The codes of :func:`geocode_records` by a search of all distinct points and a join with its result."""
    if stage:
        records = materialize(records, "records")
    pts = None
    for role, *_ in ROLES:
        p = records.select(F.col(f"{role}_lat").alias("lat"), F.col(f"{role}_lon").alias("lon"))
        pts = p if pts is None else pts.unionByName(p)
    lookup = nearest_places(pts, places, max_broadcast_rows)
    return attach_codes(records, lookup, max_broadcast_rows=max_broadcast_rows)


def enrich_countries(lines: DataFrame, places: DataFrame, line_col: str = "line") -> DataFrame:
    """Recomputed actor1/actor2/action codes of every record with at least 61 fields."""
    keys = [c for c in lines.columns if c != line_col]
    rec = (with_fields(lines, line_col).filter(F.size("fields") >= RAW_FIELDS)
           .select(*keys, *role_coordinates()))
    out = geocode_records(rec, places)
    return out.select(*keys, "actor1_cc", "actor2_cc", "action_cc")


def geocode_audit(lines: DataFrame, places: DataFrame, line_col: str = "line") -> DataFrame:
    """Per stored action code: records checked and how many disagree with the nearest place."""
    from ..sources.events import ACTION_CC, ACTION_LAT, ACTION_LON, ENRICHED_FIELDS
    rec = (with_fields(lines, line_col).filter(F.size("fields") >= ENRICHED_FIELDS)
           .select(field("fields", ACTION_CC).alias("stored"),
                   double_field(field("fields", ACTION_LAT)).alias("lat"),
                   double_field(field("fields", ACTION_LON)).alias("lon"))
           .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    lookup = nearest_places(rec, places).select("lat", "lon", "country_code")
    joined = join_checked(rec, lookup, ["lat", "lon"], "left", materialized=True)
    differs = ~F.col("stored").eqNullSafe(F.col("country_code"))
    return joined.groupBy("stored").agg(F.count(F.lit(1)).alias("n"),
                                        F.count(F.when(differs, F.lit(1))).alias("n_disagree"))

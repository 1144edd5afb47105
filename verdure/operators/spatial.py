"""Area-to-tile and area-to-pixel work: tile join, overlap, covers, rasterising.

Candidate pairs come from an equi-join on one-degree grid cells of the
bounding boxes, followed by a box-overlap filter and an exact test of the
survivors. Areas and footprints are compared in the area's UTM zone, projected
with the column maths of :mod:`verdure.functions.projection`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import geometry as geo
from verdure.functions import projection as pj
from verdure.operators.series import spread_row_number
from verdure.operators.zones import _shape, bbox_of, shape_text

# Subsets double with every tile, so those of areas with more tiles aren't listed;
# see large_areas.
MAX_COVER_TILES = 16
# Subsets are listed in chunks of 2^SUBSET_CHUNK_BITS bitmasks, each chunk its
# own row, so an area with many candidate tiles spreads over many tasks.
SUBSET_CHUNK_BITS = 14
# Pieces smaller than this (square metres) are numerical slivers, not uncovered land.
MIN_PIECE_M2 = 0.01
GRID_DEGREES = 1.0


def _cells(bbox: str) -> Column:
    """Every grid cell a bounding box touches, as [cx, cy] pairs."""
    x0 = F.floor(F.col(f"{bbox}.xmin") / GRID_DEGREES)
    x1 = F.floor(F.col(f"{bbox}.xmax") / GRID_DEGREES)
    y0 = F.floor(F.col(f"{bbox}.ymin") / GRID_DEGREES)
    y1 = F.floor(F.col(f"{bbox}.ymax") / GRID_DEGREES)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.array(cx, cy))))


@F.pandas_udf(T.BooleanType())
def _intersects(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([geo.geoms_intersect(_shape(x), _shape(y)) for x, y in zip(a, b)])


def zone_tile_join(zones: DataFrame, tiles: DataFrame) -> DataFrame:
    """(object_id, tile) for every footprint sharing at least one point with an area.

    Each pair is emitted once: only in the grid cell holding the lower-left
    corner of the two boxes' intersection.
    """
    z = zones.where(F.col("geom").isNotNull()).select(
        "object_id", F.col("geom").alias("zgeom"), F.col("bbox").alias("zb"), F.explode(_cells("bbox")).alias("cell")
    )
    t = tiles.select("tile", F.col("geom").alias("tgeom"), F.col("bbox").alias("tb"), F.explode(_cells("bbox")).alias("cell"))
    pairs = z.join(t, "cell")
    overlap = (
        (F.col("zb.xmin") <= F.col("tb.xmax")) & (F.col("tb.xmin") <= F.col("zb.xmax"))
        & (F.col("zb.ymin") <= F.col("tb.ymax")) & (F.col("tb.ymin") <= F.col("zb.ymax"))
    )
    home = (F.col("cell")[0] == F.floor(F.greatest("zb.xmin", "tb.xmin") / GRID_DEGREES)) & (
        F.col("cell")[1] == F.floor(F.greatest("zb.ymin", "tb.ymin") / GRID_DEGREES)
    )
    candidates = pairs.where(overlap & home)
    return candidates.where(_intersects(shape_text(F.col("zgeom")), shape_text(F.col("tgeom")))).select("object_id", "tile")


def zone_epsg(bbox: str = "bbox") -> Column:
    """UTM zone of the bounding-box centre."""
    lon_c = (F.col(f"{bbox}.xmin") + F.col(f"{bbox}.xmax")) / 2.0
    lat_c = (F.col(f"{bbox}.ymin") + F.col(f"{bbox}.ymax")) / 2.0
    return pj.utm_epsg(lon_c, lat_c)


@F.pandas_udf(T.DoubleType())
def _clip_area(zone: pd.Series, tile: pd.Series) -> pd.Series:
    return pd.Series([geo.clip_area(_shape(z), _shape(t)[0][0]) for z, t in zip(zone, tile)])


def projected_pairs(pairs: DataFrame, zones: DataFrame, tiles: DataFrame) -> DataFrame:
    """Pairs with the area and the footprint both projected to the area's UTM zone."""
    z = zones.select("object_id", "geom", zone_epsg().alias("epsg"))
    t = tiles.select("tile", F.col("geom").alias("tgeom"))
    joined = pairs.join(z, "object_id").join(t, "tile")
    return joined.select(
        "object_id",
        "tile",
        "epsg",
        pj.project_geom(F.col("geom"), F.col("epsg")).alias("zone_xy"),
        pj.project_geom(F.col("tgeom"), F.col("epsg")).alias("tile_xy"),
    )


def tile_overlap_area(projected: DataFrame) -> DataFrame:
    """Overlap area in m² and the tile's 0-based position by ascending area, then name.

    The window holds one area's candidate tiles, a handful of rows.
    """
    areas = projected.select("object_id", "tile", _clip_area(shape_text(F.col("zone_xy")), shape_text(F.col("tile_xy"))).alias("area_m2"))
    w = Window.partitionBy("object_id").orderBy(F.col("area_m2").asc(), F.col("tile").asc())
    return areas.withColumn("tile_pos", (F.row_number().over(w) - 1).cast("int"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _masks(zone: pd.Series, tiles: pd.Series) -> pd.Series:
    out = []
    for z, ts in zip(zone, tiles):
        rings = [t[0][0] for t in _shape(ts)]
        if len(rings) > MAX_COVER_TILES:
            out.append(None)
            continue
        out.append(geo.coverage_masks(_shape(z), rings, MIN_PIECE_M2))
    return pd.Series(out)


def enumerate_covers(projected: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Every subset of an area's candidate tiles whose union contains the area.

    The area is cut into pieces by the footprints; each piece carries the
    bitmask of tiles over it. Subsets are bitmasks over tile positions; one
    covers the area when it shares a bit with every piece's mask. Ranks order
    subsets by size, then by their position lists.

    The 2^n - 1 subsets of an area are listed in chunks spread over tasks, and
    ranked by a range-partitioned row number, so an area with many tiles is
    never held by one task.
    """
    ordered = projected.join(overlaps.select("object_id", "tile", "tile_pos"), ["object_id", "tile"])
    per_zone = ordered.groupBy("object_id").agg(
        F.first("zone_xy").alias("zone_xy"),
        F.array_sort(F.collect_list(F.struct("tile_pos", "tile", "tile_xy"))).alias("__t"),
    )
    per_zone = per_zone.where(F.size("__t") <= MAX_COVER_TILES).select(
        "object_id",
        F.transform("__t", lambda s: s["tile"]).alias("names"),
        _masks(shape_text(F.col("zone_xy")), shape_text(F.transform("__t", lambda s: s["tile_xy"]))).alias("masks"),
    )
    usable = per_zone.where(F.col("masks").isNotNull() & (F.size("masks") > 0) & ~F.array_contains("masks", F.lit(0)))
    last = F.expr("shiftleft(1L, size(names)) - 1L")
    chunks = usable.select(
        "object_id", "names", "masks", last.alias("last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(last, SUBSET_CHUNK_BITS))).alias("chunk"),
    ).repartition("object_id", "chunk")
    lo = F.greatest(F.lit(1).cast("long"), F.shiftleft("chunk", SUBSET_CHUNK_BITS))
    hi = F.least(F.col("last"), F.shiftleft(F.col("chunk") + 1, SUBSET_CHUNK_BITS) - 1)
    subsets = chunks.select("object_id", "names", "masks", F.explode(F.sequence(lo, hi)).alias("s"))
    covering = subsets.where(F.forall("masks", lambda m: F.col("s").bitwiseAND(m) != 0))
    positions = F.expr("filter(sequence(0, size(names) - 1), i -> (shiftright(s, i) & 1L) = 1L)")
    covers = covering.select(
        "object_id", positions.alias("pos"), F.transform(positions, lambda i: F.element_at(F.col("names"), i + 1)).alias("tiles")
    )
    ranked = spread_row_number(covers, "object_id", [F.size("pos"), F.col("pos")], "cover_rank")
    return ranked.select("object_id", F.col("cover_rank").cast("int").alias("cover_rank"), "tiles")


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def _pieces(zone: pd.Series, tiles: pd.Series) -> pd.Series:
    masks = [geo.coverage_masks(_shape(z), [t[0][0] for t in _shape(ts)], MIN_PIECE_M2) for z, ts in zip(zone, tiles)]
    return pd.Series([[[i for i in range(m.bit_length()) if m >> i & 1] for m in ms] for ms in masks])


def large_areas(projected: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Areas with too many candidate tiles for :func:`enumerate_covers`, and what must be covered.

    The footprints cut an area into pieces. ``pieces`` has, for each, the positions in
    ``names`` of the tiles over it; a set of tiles covers the area when it has one of every piece.
    """
    ordered = projected.join(overlaps.select("object_id", "tile", "tile_pos"), ["object_id", "tile"])
    per_zone = ordered.groupBy("object_id").agg(
        F.first("zone_xy").alias("zone_xy"), F.array_sort(F.collect_list(F.struct("tile_pos", "tile", "tile_xy"))).alias("__t")
    )
    return per_zone.where(F.size("__t") > MAX_COVER_TILES).select(
        "object_id", F.transform("__t", lambda s: s["tile"]).alias("names"),
        _pieces(shape_text(F.col("zone_xy")), shape_text(F.transform("__t", lambda s: s["tile_xy"]))).alias("pieces"),
    )


ROW_SPANS = T.ArrayType(T.StructType([T.StructField("c0", T.LongType()), T.StructField("c1", T.LongType())]))


@F.pandas_udf(ROW_SPANS)
def _row_spans(pieces: pd.Series, rows: pd.Series) -> pd.Series:
    out = []
    for ps, r in zip(pieces, rows):
        segs = [(p["ua"], p["va"], p["ub"], p["vb"]) for p in ps]
        out.append([{"c0": a, "c1": b} for a, b in geo.row_spans(segs, int(r))])
    return pd.Series(out)


def zone_spans(grids: DataFrame) -> DataFrame:
    """Rows of pixels of each (area, grid) that share positive area with the area.

    ``grids`` has object_id, epsg, res and the WGS84 ``geom``. Every ring edge
    is cut into the pixel rows it crosses (work grows with the perimeter, not
    the area); a group-by on (area, grid, row) gathers a row's edge pieces,
    whose trapezoids give the touched column spans ``c0`` to ``c1`` of row ``gy``.
    Rows of one large area land in many groups, so no task holds a whole area.
    """
    return planar_spans(grids.select("object_id", "epsg", "res", pj.project_geom(F.col("geom"), F.col("epsg")).alias("xy")))


def rasterize_zones(grids: DataFrame) -> DataFrame:
    """Pixels of each (area, grid) that share positive area with the area."""
    return span_pixels(zone_spans(grids))


def rasterize_planar(projected: DataFrame) -> DataFrame:
    """Touched pixels of shapes already in grid coordinates (``xy``, metres), pixel size ``res``."""
    return span_pixels(planar_spans(projected))


def span_pixels(spans: DataFrame) -> DataFrame:
    return spans.select("object_id", "epsg", "res", F.explode(F.sequence("c0", "c1")).alias("gx"), "gy")


def planar_spans(projected: DataFrame) -> DataFrame:
    """Rows of touched pixels of shapes in grid coordinates."""
    rings = projected.select("object_id", "epsg", "res", F.explode(F.flatten("xy")).alias("ring")).where(F.size("ring") >= 2)
    edges = rings.select(
        "object_id", "epsg", "res",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.size("ring") - 2), lambda k: F.struct(F.col("ring")[k].alias("p"), F.col("ring")[k + 1].alias("q")))
        ).alias("e"),
    )
    uv = edges.select(
        "object_id", "epsg", "res",
        (F.col("e.p")[0] / F.col("res")).alias("u1"), (-F.col("e.p")[1] / F.col("res")).alias("v1"),
        (F.col("e.q")[0] / F.col("res")).alias("u2"), (-F.col("e.q")[1] / F.col("res")).alias("v2"),
    ).where(F.col("v1") != F.col("v2"))
    lo = F.least("v1", "v2")
    hi = F.greatest("v1", "v2")
    spanned = uv.select(
        "*", F.explode(F.sequence(F.floor(lo), F.ceil(hi) - 1)).alias("row")
    )
    va = F.greatest(F.least("v1", "v2"), F.col("row").cast("double"))
    vb = F.least(F.greatest("v1", "v2"), F.col("row").cast("double") + 1.0)
    slope = (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))
    pieces = spanned.select(
        "object_id", "epsg", "res", "row",
        F.struct(
            (F.col("u1") + (va - F.col("v1")) * slope).alias("ua"), va.alias("va"),
            (F.col("u1") + (vb - F.col("v1")) * slope).alias("ub"), vb.alias("vb"),
        ).alias("piece"),
    ).where(F.col("piece.vb") > F.col("piece.va"))
    per_row = pieces.groupBy("object_id", "epsg", "res", "row").agg(F.collect_list("piece").alias("pieces"))
    spans = per_row.select("object_id", "epsg", "res", "row", F.explode(_row_spans(F.col("pieces"), F.col("row"))).alias("span"))
    return spans.select("object_id", "epsg", "res", F.col("row").cast("long").alias("gy"), "span.c0", "span.c1")


def zone_grids(zones: DataFrame, pairs: DataFrame, raster_grids: DataFrame) -> DataFrame:
    """Each area with every distinct (epsg, res) of the rasters of its tiles."""
    grids = pairs.join(raster_grids.select("tile", "epsg", "res").distinct(), "tile").select("object_id", "epsg", "res").distinct()
    return grids.join(zones.select("object_id", "geom"), "object_id")


__all__ = ["zone_tile_join", "projected_pairs", "tile_overlap_area", "enumerate_covers", "rasterize_zones", "rasterize_planar", "zone_spans", "zone_grids", "bbox_of"]

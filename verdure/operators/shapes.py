"""Validity, area and identity of polygonal shapes, tested ring by ring and edge by edge.

A grid is laid over every shape, finer for shapes with more edges. Only edges in the same
cell are compared, so a boundary of many edges spreads over tasks and none holds all its pairs.

Shapes are rows of ``object_id`` and ``geom``, polygon -> ring -> vertex -> [x, y], ring 0
the shell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of a grid cell by which edges reach into the next one, far above rounding errors.
PAD = 1e-6
# A vertex this close (degrees) to the line between its neighbours is no corner.
ON_LINE = 1e-12
KEY_DIGITS = 9


def _rings(shapes: DataFrame) -> DataFrame:
    """One row per ring with its ``edges`` (``a`` to ``b``), signed area, and whether it is ``sound``.

    Repeated vertices are left out. A sound ring is closed, has four vertices or more, and
    encloses something. ``box``, ``side`` and ``n_rings`` describe the whole shape.
    """
    points = F.flatten(F.flatten("geom"))
    ends = lambda i: F.struct(F.array_min(F.transform(points, lambda p: p[i])).alias("low"), F.array_max(F.transform(points, lambda p: p[i])).alias("high"))
    parts = shapes.where("geom IS NOT NULL").select(
        "object_id", "geom", F.struct(ends(0).alias("x"), ends(1).alias("y")).alias("box"), F.ceil(F.sqrt(F.size(points))).alias("side"), F.size(F.flatten("geom")).alias("n_rings")
    )
    parts = parts.select("object_id", "box", "side", "n_rings", F.posexplode("geom").alias("part", "polygon"))
    rings = parts.select("object_id", "box", "side", "n_rings", "part", F.posexplode("polygon").alias("ring", "given"))
    # The functions below see only their own element: one that read another computed array would compute it again each time.
    n = F.greatest(F.size("given") - 1, F.lit(0))
    point = lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))
    pairs = F.arrays_zip(F.transform(F.slice("given", 1, n), point).alias("a"), F.transform(F.slice("given", 2, n), point).alias("b"))
    rings = rings.withColumn("edges", F.filter(pairs, lambda e: e["a"] != e["b"]))
    # Measured from the first vertex, so that large coordinates don't hide a small area.
    start = F.struct(F.lit(0.0).alias("total"), F.get("edges", F.lit(0))["a"].alias("o"))
    swept = lambda o, e: (e["a"]["x"] - o["x"]) * (e["b"]["y"] - o["y"]) - (e["b"]["x"] - o["x"]) * (e["a"]["y"] - o["y"])
    add = lambda s, e: F.struct((s["total"] + swept(s["o"], e)).alias("total"), s["o"].alias("o"))
    rings = rings.withColumn("area", F.aggregate("edges", start, add, lambda s: s["total"] / 2))
    closed = F.get("given", F.lit(0)) == F.get("given", F.size("given") - 1)
    return rings.withColumn("sound", F.coalesce(closed & (F.size("edges") >= 3) & (F.col("area") != 0), F.lit(False)))


def _edges(rings: DataFrame) -> DataFrame:
    """One row per edge, with its ends on the shape's grid (``u``, ``v``)."""
    edges = rings.select("object_id", "box", "side", "part", "ring", (F.size("edges") - 1).alias("last"), F.posexplode("edges").alias("at", "e"))

    def scaled(end: str, axis: str) -> Column:
        low, high = F.col(f"box.{axis}.low"), F.col(f"box.{axis}.high")
        return (F.col(f"e.{end}.{axis}") - low) / F.nullif(high - low, F.lit(0.0)) * F.col("side")

    places = [scaled(end, axis).alias(f"{name}{k}") for axis, name in (("x", "u"), ("y", "v")) for k, end in ((1, "a"), (2, "b"))]
    return edges.select("object_id", "part", "ring", "at", "last", "e.a", "e.b", *places)


def _steps(one: Column, two: Column) -> Column:
    """The grid steps between two places, both included."""
    return F.explode(F.sequence(F.floor(F.least(one, two) - PAD), F.floor(F.greatest(one, two) + PAD)))


def _turn(p: Column, q: Column, r: Column) -> Column:
    """Positive where p, q, r turn left, 0 where they lie on one line."""
    return (q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"])


def _crossed(edges: DataFrame) -> DataFrame:
    """Shapes with edges that cross or run along each other, or a ring that touches itself."""
    cells = edges.withColumn("cx", _steps(F.col("u1"), F.col("u2")))
    run = F.nullif(F.col("u2") - F.col("u1"), F.lit(0.0))
    # How far along the edge it enters and leaves the column; all of an upright edge is in it.
    share = lambda at, other: F.when(run.isNull(), other).otherwise(F.least(F.greatest((at - F.col("u1")) / run, F.lit(0.0)), F.lit(1.0)))
    height = lambda at, other: F.col("v1") + share(at, other) * (F.col("v2") - F.col("v1"))
    cells = cells.withColumn("cy", _steps(height(F.col("cx") - PAD, 0.0), height(F.col("cx") + 1 + PAD, 1.0)))
    cells = cells.select("object_id", "cx", "cy", F.struct("part", "ring", "at").alias("id"), "last", "a", "b")
    pairs = cells.alias("p").join(cells.alias("q"), ["object_id", "cx", "cy"]).where("p.id < q.id")
    a, b, c, d = (F.col(name) for name in ("p.a", "p.b", "q.a", "q.b"))
    sides = [F.signum(_turn(*three)) for three in ((a, b, c), (a, b, d), (c, d, a), (c, d, b))]
    in_line = (sides[0] == 0) & (sides[1] == 0)
    first, second = sides[0] * sides[1], sides[2] * sides[3]

    def shared(axis: str) -> Column:
        """Length that both edges share on one axis; negative where they are apart."""
        return F.least(F.greatest(a[axis], b[axis]), F.greatest(c[axis], d[axis])) - F.greatest(F.least(a[axis], b[axis]), F.least(c[axis], d[axis]))

    near = (shared("x") >= 0) & (shared("y") >= 0)
    same_ring = (F.col("p.id.part") == F.col("q.id.part")) & (F.col("p.id.ring") == F.col("q.id.ring"))
    apart = F.col("q.id.at") - F.col("p.id.at")
    neighbours = same_ring & ((apart == 1) | (apart == F.col("p.last")))
    along = in_line & (F.greatest(shared("x"), shared("y")) > 0)
    touching = same_ring & ~neighbours & (in_line | ((first <= 0) & (second <= 0)))
    return pairs.where(near & (((first < 0) & (second < 0)) | along | touching)).select("object_id")


def _misplaced(rings: DataFrame) -> DataFrame:
    """Shapes with a hole outside its shell or inside another hole, or a part inside another part.

    Edges that don't cross leave each ring inside or outside another as a whole, so one of
    its points decides: it is inside if a ray from it meets the other ring an odd number of
    times. The point lies on the first edge, where no other ring is likely to have a corner.
    """
    several = rings.where("n_rings > 1")
    e = F.get("edges", F.lit(0))
    at = lambda axis: e["a"][axis] + 0.3819660112501051 * (e["b"][axis] - e["a"][axis])
    low, high = F.col("box.y.low"), F.col("box.y.high")
    probes = several.select("object_id", F.col("part").alias("of"), F.col("ring").alias("of_ring"), at("x").alias("x"), at("y").alias("y"), F.floor((at("y") - low) / F.nullif(high - low, F.lit(0.0)) * F.col("side")).alias("cy"))
    strips = _edges(several).withColumn("cy", _steps(F.col("v1"), F.col("v2"))).select("object_id", "cy", "part", "ring", "a", "b")
    x, y, a, b = (F.col(name) for name in ("x", "y", "a", "b"))
    passes = ((a["y"] > y) != (b["y"] > y)) & (x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / F.nullif(b["y"] - a["y"], F.lit(0.0)))
    met = probes.join(strips, ["object_id", "cy"]).where("of != part OR of_ring != ring").where(passes)
    inside = met.groupBy("object_id", "of", "of_ring", "part", "ring").agg(F.count("*").alias("n")).where("n % 2 = 1")
    inside = inside.groupBy("object_id", "of", "of_ring", "part").agg(F.bool_or(F.col("ring") == 0).alias("shell"), F.bool_or(F.col("ring") > 0).alias("hole")).where("shell AND NOT hole")
    found = inside.groupBy("object_id").agg(F.count_if(F.expr("of_ring > 0 AND of = part")).alias("placed"), F.count_if(F.expr("of_ring = 0 AND of != part")).alias("covered"))
    holes = several.groupBy("object_id").agg(F.count_if(F.col("ring") > 0).alias("holes"))
    return holes.join(found, "object_id", "left").where("coalesce(placed, 0) < holes OR covered > 0").select("object_id")


def invalid_shapes(shapes: DataFrame) -> DataFrame:
    """``object_id`` of every shape that is no valid polygon or multi-polygon.

    In a valid one every ring is sound, no edges cross or run along each other, no ring touches
    itself, holes lie inside their shell and outside one another, and parts don't overlap. Parts
    that share an edge aren't valid either, as they are one part. Shapes without any polygon
    or with an empty one are invalid; NULL shapes are left out.
    """
    rings = _rings(shapes)
    empty = shapes.where((F.size("geom") == 0) | F.exists("geom", lambda polygon: F.size(polygon) == 0)).select("object_id")
    unsound = rings.where("NOT sound").select("object_id")
    return empty.unionByName(unsound).unionByName(_crossed(_edges(rings))).unionByName(_misplaced(rings)).distinct()


def shape_facts(shapes: DataFrame) -> DataFrame:
    """Area of each valid shape, and a ``shape_key`` that is equal for equal sets of points.

    The first vertex, a ring's direction, the order of parts and holes, and repeated vertices
    or vertices on a straight edge don't change the key.
    """
    rings = _rings(shapes)
    n = F.size("edges")
    ahead = F.transform("edges", lambda e: e["b"])
    around = F.arrays_zip(F.transform("edges", lambda e: e["a"]).alias("q"), ahead.alias("r"), F.concat(F.slice("edges", n, 1), F.slice("edges", 1, n - 1)).alias("before"))

    def corner(v: Column) -> Column:
        p, q, r = v["before"]["a"], v["q"], v["r"]
        return F.abs(_turn(p, q, r)) > ON_LINE * F.hypot(r["x"] - p["x"], r["y"] - p["y"])

    # Adding 0 turns -0.0 into 0.0.
    rounded = lambda v: F.struct(*[(F.round(v["q"][c], KEY_DIGITS) + 0.0).alias(c) for c in ("x", "y")])
    corners = rings.select("object_id", "part", "ring", "area", F.transform(F.filter(around, corner), rounded).alias("c"))
    corners = corners.withColumn("c", F.when(F.col("area") < 0, F.reverse("c")).otherwise(F.col("c")))
    first = F.array_position("c", F.array_min("c")).cast("int")
    corners = corners.where(F.size("c") > 0).withColumn("first", first)
    turned = F.concat(F.slice("c", F.col("first"), F.size("c")), F.slice("c", F.lit(1), F.col("first") - 1))
    keyed = corners.select("object_id", "part", "ring", F.abs("area").alias("area"), F.concat(F.when(F.col("ring") == 0, "+").otherwise("-"), F.sha2(F.to_json(turned), 256)).alias("key"))
    joined = lambda keys: F.array_join(F.array_sort(F.collect_list(keys)), "")
    parts = keyed.groupBy("object_id", "part").agg(F.sum(F.when(F.col("ring") == 0, F.col("area")).otherwise(-F.col("area"))).alias("area"), joined("key").alias("key"))
    return parts.groupBy("object_id").agg(F.sum("area").alias("area"), F.sha2(joined(F.sha2("key", 256)), 256).alias("shape_key"))

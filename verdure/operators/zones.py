"""Area boundaries: parsing, validity, repair, duplicates and QA.

Boundaries arrive as GeoJSON geometry text. Validity is tested edge by edge (see
:mod:`verdure.operators.shapes`), and only invalid shapes go to the even-odd repair.
Duplicates are found by grouping on a key of the shape rather than by a self-join.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.functions import geometry as geo
from verdure.operators.shapes import invalid_shapes, shape_facts
from verdure.schemas import GEOM, POLYGON
from verdure.sources.scratch import materialize

WGS84 = "EPSG:4326"
NULL_GEOMETRY = "NULL_GEOMETRY"
CRS_MISMATCH = "CRS_MISMATCH"
INVALID_GEOMETRY = "INVALID GEOMETRY"
DUPLICATE_GEOMETRY = "DUPLICATE_GEOMETRY"


def parse_geometry(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as a nested-array MultiPolygon."""
    kind = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    return (
        F.when(kind == "MultiPolygon", F.from_json(coords, GEOM))
        .when(kind == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .otherwise(F.lit(None).cast(GEOM))
    )


def bbox_of(geom: Column) -> Column:
    """Minimum and maximum x and y over every vertex; NULL for a NULL shape."""
    pts = F.flatten(F.flatten(geom))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.when(
        geom.isNotNull(),
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )


def read_zones(boundaries: DataFrame) -> DataFrame:
    """Typed area rows, one per object_id, with shape and bounding box."""
    rows = boundaries.dropDuplicates(["object_id"]).select(
        "object_id", "unit_code", "unit_name", "unit_type", "crs", parse_geometry(F.col("geometry")).alias("geom")
    )
    return rows.withColumn("bbox", bbox_of(F.col("geom")))


def read_tile_index(tile_index: DataFrame) -> DataFrame:
    """Tile footprints as one-polygon shapes with bounding boxes.

    An empty index is an error: without footprints no area can be covered.
    """
    if tile_index.isEmpty():
        raise ValueError("the tile index has no rows")
    tiles = tile_index.select("tile", "epsg", parse_geometry(F.col("footprint")).alias("geom"))
    return tiles.withColumn("bbox", bbox_of(F.col("geom")))


def shape_text(shape: Column) -> Column:
    """A nested-array shape as JSON text, the form the Python shape helpers take.

    Deeply nested arrays are handed to Python as text: Arrow's conversion of
    four-level nested lists to pandas is avoided, and text decodes fast.
    """
    return F.to_json(shape)


def _shape(text):
    """A shape from :func:`shape_text`, as nested lists; None stays None."""
    return None if text is None else json.loads(text)


@F.pandas_udf(GEOM)
def _repair(shapes: pd.Series) -> pd.Series:
    return pd.Series([None if s is None else geo.repair(_shape(s)) or None for s in shapes], dtype=object)


def _flag_valid(shapes: DataFrame, name: str) -> DataFrame:
    """``shapes`` with a column that tells valid from invalid ones, NULL without a shape."""
    invalid = invalid_shapes(shapes.select("object_id", "geom")).withColumn("bad", F.lit(True))
    return shapes.join(invalid, "object_id", "left").withColumn(name, F.when(F.col("geom").isNotNull(), F.col("bad").isNull())).drop("bad")


def repair_zones(zones: DataFrame) -> DataFrame:
    """Validity flag, even-odd repair, area and shape key of each area.

    Valid shapes pass unchanged; only invalid ones are rebuilt, one at a time. The result is
    checkpointed because validity, duplicates, QA and the validated table all read it.
    """
    checked = _flag_valid(materialize(zones), "was_valid")
    rebuilt = _repair(F.when(~F.col("was_valid"), shape_text(F.col("geom"))))
    checked = materialize(checked.withColumn("repaired_geom", F.when(F.col("was_valid"), F.col("geom")).otherwise(rebuilt)))
    results = checked.select("object_id", F.col("repaired_geom").alias("geom"))
    rebuilt = results.join(checked.where("NOT was_valid").select("object_id"), "object_id", "left_semi")
    # Most deliveries have nothing to rebuild, and then nothing to check again.
    n_rebuilt = checked.agg(F.count_if(~F.col("was_valid"))).first()[0]
    again = _flag_valid(rebuilt, "mended") if n_rebuilt else checked.limit(0).select("object_id", "geom", F.lit(False).alias("mended"))
    found = checked.join(again.drop("geom"), "object_id", "left").join(shape_facts(results), "object_id", "left")
    success = F.when(F.col("geom").isNotNull(), F.col("was_valid") | F.coalesce("mended", F.lit(False)))
    return materialize(found.select(
        "object_id", "unit_code", "unit_name", "unit_type", "crs", "geom", "was_valid", success.alias("repair_success"),
        F.col("area").alias("repaired_area"), "repaired_geom", "shape_key",
    ))


def check_zone_validity(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col("geom").isNotNull()).select("object_id", "was_valid")


def duplicate_zones(repaired: DataFrame) -> DataFrame:
    """Areas whose repaired shape equals that of an area with a higher id.

    Equal shapes share a canonical key, so a group-by on the key finds the
    highest id of each group and a join flags the others.
    """
    keyed = repaired.where(F.col("shape_key").isNotNull()).select("object_id", "shape_key")
    top = keyed.groupBy("shape_key").agg(F.max("object_id").alias("duplicate_of"))
    return keyed.join(top, "shape_key").where(F.col("object_id") < F.col("duplicate_of")).select("object_id", "duplicate_of")


def zone_qa_failures(repaired: DataFrame, duplicates: DataFrame) -> DataFrame:
    """First failing reason per area, plus a duplicate row where it applies."""
    reason = (
        F.when(F.col("geom").isNull(), F.lit(NULL_GEOMETRY))
        .when(~F.col("crs").eqNullSafe(F.lit(WGS84)), F.lit(CRS_MISMATCH))
        .when(F.col("repair_success") == F.lit(False), F.lit(INVALID_GEOMETRY))
    )
    chain = repaired.select(
        "object_id", reason.alias("reason"), F.col("unit_code").alias("park_code"), F.col("unit_name").alias("park_name")
    ).where(F.col("reason").isNotNull())
    dups = duplicates.join(repaired.select("object_id", "unit_code", "unit_name"), "object_id").select(
        "object_id", F.lit(DUPLICATE_GEOMETRY).alias("reason"), F.col("unit_code").alias("park_code"), F.col("unit_name").alias("park_name")
    )
    return chain.unionByName(dups)


def validated_zones(repaired: DataFrame, failures: DataFrame) -> DataFrame:
    """Areas without any failure, with their repaired shape.

    An anti-join on the id; ids are never NULL, so no failure row can reject
    every area.
    """
    failed = failures.select("object_id").distinct()
    ok = repaired.join(failed, "object_id", "left_anti")
    return ok.select(
        "object_id",
        F.col("unit_code").alias("park_code"),
        F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"),
        F.col("repaired_geom").alias("geom"),
    )


def zone_qa_metrics(raw: DataFrame, repaired: DataFrame, validated: DataFrame, failures: DataFrame) -> DataFrame:
    """raw rows, repair attempts, validated areas and failure rows."""
    counts = [
        raw.agg(F.count(F.lit(1)).alias("value")).select(F.lit("raw").alias("metric"), "value"),
        repaired.agg(F.count_if(F.col("was_valid") == F.lit(False)).cast("long").alias("value")).select(F.lit("repaired").alias("metric"), "value"),
        validated.agg(F.count(F.lit(1)).alias("value")).select(F.lit("validated").alias("metric"), "value"),
        failures.agg(F.count(F.lit(1)).alias("value")).select(F.lit("failures").alias("metric"), "value"),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("metric", F.col("value").cast("long").alias("value"))


def search_zones(zones: DataFrame, text: str = "la") -> DataFrame:
    """Areas whose name contains ``text``, ignoring case; a missing name is ''."""
    name = F.lower(F.coalesce(F.col("unit_name"), F.lit("")))
    return zones.where(F.instr(name, text.lower()) > 0).select("object_id", "unit_code", "unit_name")


def resolve_zones(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each request's text to one area by case-insensitive name prefix.

    A prefix test is not an equi-join, so each lowered area name is expanded
    into its prefixes. These are reduced to one row each, with the number of
    areas and the one to choose, before requests are equi-joined on the prefix:
    a short text that many areas share meets one row. ``%`` and ``_`` are
    ordinary characters. The chosen area is an exact
    (case-insensitive) match, else the matching area with the lowest id.
    """
    req = requests.select("request_id", "zone_query", F.lower(F.col("zone_query")).alias("__q"))
    named = zones.where(F.col("park_name").isNotNull()).select("object_id", F.lower(F.col("park_name")).alias("__name"))
    prefixes = named.select(
        "object_id", "__name", F.explode(F.sequence(F.lit(0), F.length("__name"))).alias("__len")
    ).select("object_id", "__name", F.expr("substring(__name, 1, __len)").alias("__q"))
    best = prefixes.groupBy("__q").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.min(F.struct((F.col("__name") != F.col("__q")).alias("__inexact"), F.col("object_id"))).alias("__b"),
    )
    out = req.join(best, "__q", "left")
    return out.select(
        "request_id",
        "zone_query",
        F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"),
        F.col("__b.object_id").alias("object_id"),
        F.when(F.col("__b").isNull(), F.lit("no_match")).alias("error"),
    )


def work_grid(resolved: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (area, year, month) work items asked for, with their request count."""
    asked = resolved.where(F.col("object_id").isNotNull()).select("request_id", "object_id").join(
        requests.select("request_id", "year", "month"), "request_id"
    )
    asked = asked.where(F.col("month").isNotNull())
    return asked.groupBy("object_id", "year", "month").agg(F.count(F.lit(1)).alias("n_requests"))


def pending_work(items: DataFrame, zones: DataFrame, done: DataFrame, overwrite: bool = False) -> DataFrame:
    """Work items whose area code has no recorded statistics for that month."""
    if overwrite:
        return items.select("object_id", "year", "month")
    coded = items.join(zones.select("object_id", "park_code"), "object_id", "left")
    recorded = done.select("park_code", "year", "month").where(F.col("park_code").isNotNull()).distinct()
    return coded.join(recorded, ["park_code", "year", "month"], "left_anti").select("object_id", "year", "month")

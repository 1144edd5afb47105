"""Area-to-tile and area-to-pixel jobs over ``boundaries``, ``tile_index``
and ``band_headers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import rasters as rs
from verdure.operators import spatial as sp
from verdure.plans.zones import passing_zones, read_tile_index
from verdure.sources import tables
from verdure.sources.scratch import materialize


def validated_zones(spark: SparkSession, root: str) -> DataFrame:
    """Validated areas with their bounding boxes, written once to the checkpoint folder."""
    return materialize(passing_zones(spark, root).withColumn("bbox", sp.bbox_of(F.col("geom"))))


def zone_tile_join(spark: SparkSession, root: str) -> DataFrame:
    return sp.zone_tile_join(validated_zones(spark, root), read_tile_index(spark, root))


def _projected(spark: SparkSession, root: str) -> DataFrame:
    zones = validated_zones(spark, root)
    tiles = read_tile_index(spark, root)
    return sp.projected_pairs(sp.zone_tile_join(zones, tiles), zones, tiles)


def tile_overlap_area(spark: SparkSession, root: str) -> DataFrame:
    return sp.tile_overlap_area(_projected(spark, root))


def enumerate_covers(spark: SparkSession, root: str) -> DataFrame:
    projected = _projected(spark, root)
    return sp.enumerate_covers(projected, sp.tile_overlap_area(projected))


def raster_grids(spark: SparkSession, root: str) -> DataFrame:
    """(tile, epsg, res) of every band raster whose name parses."""
    return rs.parsed_headers(tables.band_headers(spark, root)).select("tile", "epsg", "res").distinct()


def zone_spans(spark: SparkSession, root: str) -> DataFrame:
    """The pixels of :func:`rasterize_zones` as rows of adjacent ones."""
    zones = validated_zones(spark, root)
    pairs = sp.zone_tile_join(zones, read_tile_index(spark, root))
    return sp.zone_spans(sp.zone_grids(zones, pairs, raster_grids(spark, root)))


def rasterize_zones(spark: SparkSession, root: str) -> DataFrame:
    return sp.span_pixels(zone_spans(spark, root))

"""Scene jobs over a folder holding ``scene_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import scenes as sc
from verdure.sources import tables


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.scene_files(spark, root, ["path", "body"])


def scan_scene_listing(spark: SparkSession, root: str) -> DataFrame:
    return sc.scene_listing(tables.read_table(spark, root, "scene_files", ["path"]))


def band_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sc.band_manifest(scan_scene_listing(spark, root))


def scene_scores(spark: SparkSession, root: str) -> DataFrame:
    return sc.scene_scores(_files(spark, root))


def scene_scores_by_tile_month(spark: SparkSession, root: str) -> DataFrame:
    return sc.scene_scores_by_tile_month(scene_scores(spark, root))


# Plain-SQL statements of what the jobs above return, over the input tables.
_LISTING_PARTS_SQL = r"""
SELECT path,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 1) AS utm,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 2) AS lat,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 3) AS sq,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 4) AS y,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 5) AS m,
       regexp_extract(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$', 6) AS d
FROM scene_files
WHERE regexp_matches(path, '^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$')
"""

SCAN_SCENE_LISTING_SQL = f"""
SELECT DISTINCT lpad(utm, 2, '0') || lat || sq AS tile,
       try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) AS date
FROM ({_LISTING_PARTS_SQL})
WHERE try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) IS NOT NULL
"""

BAND_MANIFEST_SQL = f"""
SELECT l.tile, l.date, b.band,
       CAST(substr(l.tile, 1, 2) AS INTEGER) AS utm_zone, substr(l.tile, 3, 1) AS lat_band, substr(l.tile, 4, 2) AS square,
       'tiles/' || CAST(substr(l.tile, 1, 2) AS INTEGER) || '/' || substr(l.tile, 3, 1) || '/' || substr(l.tile, 4, 2) || '/'
         || year(l.date) || '/' || month(l.date) || '/' || day(l.date) || '/0/R10m/' || b.band || '.jp2' AS source_uri,
       l.tile || '_' || year(l.date) || '_' || month(l.date) || '_' || day(l.date) || '_' || b.band || '.jp2' AS file_name
FROM ({SCAN_SCENE_LISTING_SQL}) l CROSS JOIN (VALUES ('B04'), ('B08')) b(band)
"""

"""Band raster jobs over a folder holding ``band_headers`` and ``band_blocks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import rasters as rs
from verdure.sources import tables


def raster_inventory(spark: SparkSession, root: str) -> DataFrame:
    return rs.raster_inventory(
        tables.read_table(spark, root, "band_headers", ["path"]),
        tables.stats_snapshot(spark, root, ["source_raster"]),
    )


def band_pixels(spark: SparkSession, root: str) -> DataFrame:
    return rs.band_pixels(tables.band_headers(spark, root), tables.band_blocks(spark, root))


def pick_monthly_file(spark: SparkSession, root: str) -> DataFrame:
    return rs.pick_monthly_file(raster_inventory(spark, root))


def pair_bands(spark: SparkSession, root: str) -> DataFrame:
    return rs.pair_bands(pick_monthly_file(spark, root))


def check_band_alignment(spark: SparkSession, root: str) -> DataFrame:
    return rs.check_band_alignment(tables.band_headers(spark, root))


def ndvi_pixels(spark: SparkSession, root: str) -> DataFrame:
    return rs.ndvi_pixels(tables.band_headers(spark, root), tables.band_blocks(spark, root, keep_copies=True))


def ndvi_blocks(spark: SparkSession, root: str) -> DataFrame:
    return rs.ndvi_blocks(tables.band_headers(spark, root), tables.band_blocks(spark, root, keep_copies=True))


def ndvi_qa(spark: SparkSession, root: str) -> DataFrame:
    headers = tables.band_headers(spark, root)
    return rs.ndvi_qa(rs.ndvi_pixels(headers, tables.band_blocks(spark, root, keep_copies=True)), headers)


def pixel_ndvi_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rs.pixel_ndvi_quantiles_approx(ndvi_pixels(spark, root))


# Plain-SQL statements of what the jobs above return, over the input tables.
_RAW_RE = r"'^([A-Za-z0-9]{5})_([0-9]{4})_([0-9]{1,2})_([0-9]{1,2})_(B04|B08)\.([A-Za-z0-9]+)$'"
_PRO_RE = r"'^(.+)_([0-9]{4})_([0-9]{1,2})_([0-9]{1,2})_NDVI\.tif$'"

_RAW_NAMES_SQL = f"""
SELECT name, regexp_matches(name, {_RAW_RE}) AS fits,
       regexp_extract(name, {_RAW_RE}, 1) AS tile, regexp_extract(name, {_RAW_RE}, 5) AS band,
       try(make_date(TRY_CAST(regexp_extract(name, {_RAW_RE}, 2) AS INTEGER),
                     TRY_CAST(regexp_extract(name, {_RAW_RE}, 3) AS INTEGER),
                     TRY_CAST(regexp_extract(name, {_RAW_RE}, 4) AS INTEGER))) AS date
FROM (SELECT DISTINCT path AS name FROM band_headers)
"""

_PRO_NAMES_SQL = f"""
SELECT name, regexp_matches(name, {_PRO_RE}) AS fits, regexp_extract(name, {_PRO_RE}, 1) AS zone,
       try(make_date(TRY_CAST(regexp_extract(name, {_PRO_RE}, 2) AS INTEGER),
                     TRY_CAST(regexp_extract(name, {_PRO_RE}, 3) AS INTEGER),
                     TRY_CAST(regexp_extract(name, {_PRO_RE}, 4) AS INTEGER))) AS date
FROM (SELECT DISTINCT source_raster AS name FROM stats_snapshot WHERE source_raster IS NOT NULL)
"""

RASTER_INVENTORY_SQL = f"""
SELECT name, 'raw' AS stage, CAST(NULL AS VARCHAR) AS zone,
       CASE WHEN fits AND date IS NOT NULL THEN tile END AS tile,
       CASE WHEN fits AND date IS NOT NULL THEN band END AS band,
       CASE WHEN fits THEN date END AS date,
       CASE WHEN NOT fits THEN 'bad_name' WHEN date IS NULL THEN 'bad_date' END AS error
FROM ({_RAW_NAMES_SQL})
UNION ALL
SELECT name, 'processed', CASE WHEN fits AND date IS NOT NULL THEN zone END, NULL, NULL,
       CASE WHEN fits THEN date END,
       CASE WHEN NOT fits THEN 'bad_name' WHEN date IS NULL THEN 'bad_date' END
FROM ({_PRO_NAMES_SQL})
"""

BAND_PIXELS_SQL = """
WITH b AS (SELECT DISTINCT path, bx, "by", cells FROM band_blocks),
c AS (
  SELECT h.path, h.epsg, h.res, h.width, h.height, h.block_size AS bs,
         CAST(floor(h.x0 / h.res + 0.5) AS BIGINT) AS gx0, CAST(floor(-h.y0 / h.res + 0.5) AS BIGINT) AS gy0,
         b.bx, b."by", unnest(range(0, len(b.cells))) AS pos, unnest(b.cells) AS value
  FROM b JOIN band_headers h USING (path))
SELECT path, epsg, res, gx0 + bx * bs + pos % bs AS gx, gy0 + "by" * bs + pos // bs AS gy, value
FROM c
WHERE value IS NOT NULL AND bx * bs + pos % bs < width AND "by" * bs + pos // bs < height
"""

_PARSED_HEADERS_SQL = f"""
SELECT h.*, regexp_extract(path, {_RAW_RE}, 1) AS tile, regexp_extract(path, {_RAW_RE}, 5) AS band,
       try(make_date(TRY_CAST(regexp_extract(path, {_RAW_RE}, 2) AS INTEGER),
                     TRY_CAST(regexp_extract(path, {_RAW_RE}, 3) AS INTEGER),
                     TRY_CAST(regexp_extract(path, {_RAW_RE}, 4) AS INTEGER))) AS date
FROM band_headers h WHERE regexp_matches(path, {_RAW_RE})
"""

PICK_MONTHLY_FILE_SQL = f"""
SELECT tile, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, band,
       max(path) AS path, arg_max(date, path) AS date
FROM ({_PARSED_HEADERS_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

PAIR_BANDS_SQL = f"""
WITH p AS ({PICK_MONTHLY_FILE_SQL}),
r AS (SELECT * FROM p WHERE band = 'B04'), n AS (SELECT * FROM p WHERE band = 'B08'),
k AS (SELECT DISTINCT tile, year, month FROM p)
SELECT k.tile, k.year, k.month, r.path AS red_path, n.path AS nir_path,
       CASE WHEN r.path IS NULL OR n.path IS NULL THEN 'missing_band' WHEN r.date <> n.date THEN 'day_mismatch' END AS error
FROM k LEFT JOIN r USING (tile, year, month) LEFT JOIN n USING (tile, year, month)
"""

_PAIRS_SQL = f"""
SELECT r.tile, r.date, r.path AS r_path, n.path AS n_path, r.nodata AS rnd, n.nodata AS nnd,
       r.x0, r.y0, r.res, r.width, r.height, r.block_size AS r_bs, n.block_size AS n_bs,
       (r.epsg IS NOT DISTINCT FROM n.epsg AND r.x0 IS NOT DISTINCT FROM n.x0 AND r.y0 IS NOT DISTINCT FROM n.y0
        AND r.res IS NOT DISTINCT FROM n.res AND r.width IS NOT DISTINCT FROM n.width
        AND r.height IS NOT DISTINCT FROM n.height) AS aligned
FROM ({_PARSED_HEADERS_SQL}) r JOIN ({_PARSED_HEADERS_SQL}) n ON r.tile = n.tile AND r.date = n.date
WHERE r.band = 'B04' AND n.band = 'B08' AND r.date IS NOT NULL
"""

CHECK_BAND_ALIGNMENT_SQL = f"SELECT tile, date, aligned FROM ({_PAIRS_SQL})"

NDVI_PIXELS_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS_SQL}) WHERE aligned),
b AS (SELECT DISTINCT path, bx, "by", cells FROM band_blocks),
h AS (SELECT DISTINCT path, block_size AS bs FROM band_headers),
cell AS (
  SELECT b.path, b.bx, b."by", h.bs, unnest(range(0, len(b.cells))) AS pos, unnest(b.cells) AS v FROM b JOIN h ON b.path = h.path),
px AS (SELECT path, bx * bs + pos % bs AS px_col, "by" * bs + pos // bs AS px_row, v FROM cell WHERE v IS NOT NULL),
line AS (SELECT *, unnest(range(0, height)) AS px_row FROM p),
g AS (SELECT *, unnest(range(0, width)) AS px_col FROM line)
SELECT g.tile, g.date,
       CAST(floor(g.x0 / g.res + 0.5) AS BIGINT) + g.px_col AS gx,
       CAST(floor(-g.y0 / g.res + 0.5) AS BIGINT) + g.px_row AS gy,
       CASE WHEN r.v IS NULL OR n.v IS NULL THEN NULL
            WHEN g.rnd IS NOT NULL AND g.nnd IS NOT NULL AND (r.v = g.rnd OR n.v = g.nnd) THEN NULL
            WHEN r.v + n.v = 0 THEN NULL
            ELSE (CAST(n.v AS FLOAT) - CAST(r.v AS FLOAT)) / (CAST(n.v AS FLOAT) + CAST(r.v AS FLOAT)) END AS ndvi
FROM g
LEFT JOIN px r ON r.path = g.r_path AND r.px_col = g.px_col AND r.px_row = g.px_row
LEFT JOIN px n ON n.path = g.n_path AND n.px_col = g.px_col AND n.px_row = g.px_row
"""

NDVI_QA_SQL = f"""
WITH v AS ({NDVI_PIXELS_SQL}),
s AS (SELECT tile, date, min(CAST(ndvi AS DOUBLE)) AS mn, max(CAST(ndvi AS DOUBLE)) AS mx,
             avg(CAST(ndvi AS DOUBLE)) AS mean, stddev_pop(CAST(ndvi AS DOUBLE)) AS std, count(ndvi) AS valid
      FROM v GROUP BY 1, 2),
t AS (SELECT tile, date, CAST(width * height AS DOUBLE) AS total FROM ({_PAIRS_SQL}))
SELECT s.tile, s.date, mn AS min, mx AS max, mean, std, 100.0 * (total - valid) / total AS nodata_pct,
       NOT (valid = 0 OR mn < -1.1 OR mx > 1.1 OR 100.0 * (total - valid) / total > 90) AS passed
FROM s JOIN t USING (tile, date)
"""

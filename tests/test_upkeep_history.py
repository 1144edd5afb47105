"""Upkeep of the statistics table and long-term change, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from verdure.functions.metadata import parse_percentages
from verdure.operators import history as hs
from verdure.operators import rasters as rs
from verdure.operators import upkeep as up
from verdure.operators.spatial import span_pixels
from verdure.plans.history import harmonize_bands

D = dt.date
SELECTED = "object_id long, year int, month int, date date, tiles array<string>, score double"


def _scenes(spark):
    selected = [(i, 2024, 5, D(2024, 5, 9), ["A", "B"], 12.0) for i in (1, 2, 3)]
    zones = [(1, "ONE"), (2, "one"), (3, None)]
    return spark.createDataFrame(selected, SELECTED), spark.createDataFrame(zones, "object_id long, park_code string")


def test_backfill_lists_unrecorded_months_and_missing_files(spark):
    selected, zones = _scenes(spark)
    recorded = spark.createDataFrame([("ONE", 2024, 5), ("ONE", 2024, 5), ("one", 2024, 6), (None, 2024, 5)], "park_code string, year int, month int")
    held = [("raw", t, b, D(2024, 5, 9), None) for t, b in (("A", "B04"), ("A", "B08"), ("B", "B04"), ("B", "B04"))] + [("raw", "B", "B08", D(2024, 5, 8), None)]
    inventory = spark.createDataFrame(held, "stage string, tile string, band string, date date, error string")
    got = up.backfill_plan(selected, zones, recorded, inventory).collect()
    assert sorted((r.object_id, r.files_missing) for r in got) == [(2, 1), (3, 1)]


def test_statistics_from_another_day_are_outdated(spark):
    selected, zones = _scenes(spark)
    days = [("ONE", D(2024, 5, 2)), ("ONE", D(2024, 5, 4)), ("ONE", D(2024, 5, 4)), ("one", D(2024, 5, 4)), ("one", D(2024, 5, 9))]
    recorded = spark.createDataFrame([(c, d, d.year, d.month) for c, d in days], "park_code string, date date, year int, month int")
    scores = spark.createDataFrame([(t, D(2024, 5, 4), 40.0, True) for t in "AB"], "tile string, date date, score double, readable boolean")
    got = up.outdated_statistics(selected, zones, recorded, scores).collect()
    assert [(r.object_id, r.recorded_date, r.recorded_score) for r in got] == [(1, D(2024, 5, 4), pytest.approx(40.0))]


def test_statistics_are_set_aside_with_a_reason(spark):
    day = D(2024, 5, 2)
    rows = [("A", day, "x_NDVI.tif"), ("A", day, "x_NDVI_v2.tif"), ("A", day, "x_NDVI.tif"), ("a", day, "y"), (None, day, "z"), ("A", D(2024, 5, 3), "x")]
    stats = spark.createDataFrame(rows, "park_code string, date date, source_raster string")
    got = up.judge_statistics(stats, spark.createDataFrame([("A",), ("A",), (None,)], "park_code string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(*r, w) for r, w in zip(rows, ["repeat", None, "repeat", "orphan", "null_key", None])], key=repr)


def test_baseline_shift_compares_equal_months(spark):
    rows = [("A", 2020, 1, 0.2), ("A", 2021, 1, 0.4), ("A", 2022, 1, 0.5), ("A", 2019, 7, 0.6), ("A", 2023, 7, 0.7), ("B", 2020, 1, 0.1), ("B", 2023, 7, 0.9), (None, 2021, 2, 0.1)]
    monthly = spark.createDataFrame(rows, "park_code string, year int, month int, avg_ndvi double")
    got = {r.park_code: (r.n_months, r["shift"]) for r in hs.baseline_shift(monthly).collect()}
    assert got == {"A": (2, pytest.approx(0.15)), "B": (0, None), None: (0, None)}


def test_growing_season_crosses_the_middle_twice(spark):
    day = lambda n: D(2023, 1, 1) + dt.timedelta(n - 1)
    rows = [("A", day(1), 0.2), ("A", day(101), 0.6), ("A", day(101), 0.1), ("A", day(201), 0.2), ("B", day(5), 0.5), ("C", day(9), 0.1), ("C", day(19), 0.3), (None, day(1), 0.1), ("A", day(3), None)]
    got = {r.park_code: tuple(r)[1:] for r in hs.growing_season(spark.createDataFrame(rows, "park_code string, date date, mean_ndvi double")).collect()}
    assert got == {
        "A": (2023, 3, day(101), pytest.approx(51), pytest.approx(151), pytest.approx(100)), "B": (2023, 1, day(5), None, None, None),
        "C": (2023, 2, day(19), pytest.approx(14), None, None),
    }


def _ground(spark):
    values = {0: [(2020, 0.6), (2021, 0.5), (2021, 0.1), (2022, 0.4)], 1: [(2020, 0.5), (2022, 0.5)], 2: [(2020, 0.1), (2021, 0.3)], 3: [(2020, 0.3)], 4: [(2020, None)]}
    rows = [(1, 10.0, gx, 0, D(y, 6, 1 + n), v) for gx, series in values.items() for n, (y, v) in enumerate(series)]
    areas = [(7, 1, 10.0, gx, 0) for gx in range(9)] + [(8, 1, 10.0, 4, 0), (9, 2, 10.0, 0, 0)]
    return spark.createDataFrame(rows, "epsg int, res double, gx long, gy long, date date, v double"), spark.createDataFrame(areas, "object_id long, epsg int, res double, gx long, gy long")


def test_ground_declines_where_yearly_peaks_fall(spark):
    got = hs.declining_ground(*_ground(spark)).collect()
    assert [tuple(r) for r in got] == [(7, 1, 10.0, 4, 1, 2, 1, 1, 25.0)]


def test_composite_takes_the_greenest_view(spark):
    got = {(r.object_id, r.year): tuple(r)[3:] for r in hs.monthly_composite(*_ground(spark)).collect()}
    assert got.keys() == {(7, 2020), (7, 2021), (7, 2022)}
    assert got[7, 2021] == (5, 2, pytest.approx(0.4), pytest.approx(0.1), 0.3, 0.5) and got[7, 2020][:2] == (5, 4)


def _scenes_across_blocks(spark):
    """Made-up scenes of 5 x 3 pixels that cross a corner of the grid's blocks, once as blocks and once with a row for each pixel."""
    rng, headers, blocks = random.Random(3), [], []
    for day in ("2020_5_1", "2020_5_9", "2020_6_1", "2021_5_1", "2022_5_1"):
        for band in ("B04", "B08"):
            name = f"11SKB_{day}_{band}.tif"
            headers.append((name, 32611, 2540.0, -2550.0, 10.0, 5, 3, 1, "uint16", 0.0, 2))
            blocks += [(name, bx, by, [rng.choice([0, None, *range(1000, 9000, 500)]) for _ in range(4)]) for bx in range(3) for by in range(2) if (bx, by) != (1, 1)]
    headers = spark.createDataFrame(headers, "path string, epsg int, x0 double, y0 double, res double, width int, height int, band_count int, dtype string, nodata double, block_size int")
    blocks = spark.createDataFrame(blocks, "path string, bx int, by int, cells array<int>")
    v = F.col("ndvi").cast("double")
    pixels = rs.ndvi_pixels(headers, blocks).select(F.lit(32611).alias("epsg"), F.lit(10.0).alias("res"), "gx", "gy", "date", F.when(v >= -0.4, v).alias("v"))
    spans = spark.createDataFrame([(k, 32611, 10.0, gy, 250 + k, 256 + k) for k in (1, 2) for gy in range(254, 259)], "object_id long, epsg int, res double, gy long, c0 long, c1 long")
    return headers, hs.ground_pixels(rs.ndvi_blocks(headers, blocks), headers), pixels, spans, span_pixels(spans), hs.ground_bands(hs.scene_bands(headers), blocks)


def test_bands_meet_where_their_ground_lies(spark):
    headers = _scenes_across_blocks(spark)[0]
    # Made-up samples: a raster of 300 x 2 pixels, delivered in blocks of 512, crosses the grid's blocks.
    wide = [(f"11SKB_2024_5_{day}_{band}.tif", 32611, 0.0, 0.0, 10.0, 300, 2, 1, "uint16", nodata, 512) for day, nodata in ((1, 7.0), (2, None)) for band in ("B04", "B08")]
    cells = {"11SKB_2024_5_1_B04.tif": [7, *[1000] * 299], "11SKB_2024_5_1_B08.tif": [3000] * 300, "11SKB_2024_5_2_B04.tif": [1000] * 300, "11SKB_2024_5_2_B08.tif": [*[2000] * 299, None]}
    scenes = hs.scene_bands(spark.createDataFrame(wide, headers.schema))
    blocks = spark.createDataFrame([(path, 0, 0, (v + [None] * 512 * 512)[: 512 * 512]) for path, v in cells.items()], "path string, bx int, by int, cells array<int>")
    one = spark.createDataFrame([(1, 32611, 10.0, 0, 0, 299)], "object_id long, epsg int, res double, gy long, c0 long, c1 long")
    (got,) = hs.monthly_composite(hs.ground_bands(scenes, blocks), one).collect()
    assert (got.n_pixels, got.valid_pixels, got.max_ndvi, got.min_ndvi) == (300, 300, 0.5, pytest.approx(1 / 3))


def _sorted(rows):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows.collect())


def test_composite_of_blocks_equals_that_of_pixels(spark):
    headers, ground, pixels, spans, area_pixels, bands = _scenes_across_blocks(spark)
    got = _sorted(hs.monthly_composite(ground, spans, hs.scene_extents(headers)))
    best = pixels.groupBy("gx", "gy", F.year("date").alias("year"), F.month("date").alias("month")).agg(F.max("v").alias("v"))
    seen = area_pixels.join(best, ["gx", "gy"])
    sizes = seen.groupBy("object_id").agg(F.count_distinct("gx", "gy").alias("n_pixels"))
    figures = [F.count("v"), F.avg("v"), F.stddev_pop("v"), F.min("v"), F.max("v")]
    want = seen.where("v IS NOT NULL").join(sizes, "object_id").groupBy("object_id", "year", "month", "n_pixels").agg(*figures)
    assert len(got) == 8 and got == _sorted(want)
    assert got == _sorted(hs.monthly_composite(pixels, area_pixels))
    assert got == _sorted(hs.monthly_composite(bands, spans, hs.scene_extents(headers)))


def test_trends_of_blocks_equal_those_of_pixels(spark):
    _, ground, pixels, spans, area_pixels, bands = _scenes_across_blocks(spark)
    got = _sorted(hs.declining_ground(ground, spans))
    peaks = pixels.where("v IS NOT NULL").groupBy("gx", "gy", F.year("date").alias("year")).agg(F.max("v").alias("v"))
    place = F.row_number().over(Window.partitionBy("gx", "gy").orderBy("year"))
    slopes = peaks.withColumn("n", place.cast("double")).groupBy("gx", "gy").agg(F.regr_slope("v", "n").alias("slope"), F.count("*").alias("years"))
    seen, slope = area_pixels.join(slopes, ["gx", "gy"]), F.when(F.col("years") > 1, F.col("slope")).otherwise(0.0)
    counts = [F.count("*"), F.count_if(slope < -0.001), F.count_if(F.abs(slope) <= 0.001), F.count_if(slope > 0.001), F.count_if(F.col("years") == 1), 100 * F.count_if(slope < -0.001) / F.count("*")]
    assert len(got) == 2 and got == _sorted(seen.groupBy("object_id", "epsg", "res").agg(*counts))
    assert got == _sorted(hs.declining_ground(bands, spans))


def test_only_decimal_percentages_count():
    body = "<a><b><CLOUDY_PIXEL_PERCENTAGE>{}</CLOUDY_PIXEL_PERCENTAGE></b></a>"
    assert parse_percentages(body.format(" 12.5\n")) == (12.5, 100.0, True) and parse_percentages(body.format("")) == (100.0, 100.0, True)
    assert all(parse_percentages(body.format(x)) == (None, None, False) for x in ("nan", "inf", "1_0", " ", "12%"))


def test_newer_bands_lose_their_offset(spark, scratch_dir):
    days = {"2022_1_24": (1000, 3000), "2022_1_25": (2000, 4000)}
    names = [(f"11SKB_{day}_{band}.tif", value) for day, values in days.items() for band, value in zip(("B04", "B08"), values)]
    header = (32611, 0.0, 0.0, 10.0, 2, 2, 1, "uint16", 7.0, 2)
    headers = spark.createDataFrame([(n, *header) for n, _ in names], "path string, epsg int, x0 double, y0 double, res double, width int, height int, band_count int, dtype string, nodata double, block_size int")
    blocks = spark.createDataFrame([(n, 0, 0, [v, 0, 7, None]) for n, v in names for _ in range(2)], "path string, bx int, by int, cells array<int>")
    got = {str(r.date): (r.delivered_ndvi, r.corrected_ndvi) for r in harmonize_bands(spark, headers, blocks, f"{scratch_dir}/bands").collect()}
    assert got == {"2022-01-24": (0.5, 0.5), "2022-01-25": (pytest.approx(1 / 3), 0.5)}
    written = {r.path: r.cells for r in spark.read.parquet(f"{scratch_dir}/bands").collect()}
    assert written == {n: [v - 1000 * ("_25_" in n), 0, 7, None] for n, v in names}

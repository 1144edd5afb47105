"""Ingest rules on small hand-worked rows: complete covers, area shares, names, requests and QA tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from verdure.operators import ingest as ig
from verdure.operators import rasters as rs
from verdure.operators import scenes as sc
from verdure.operators import spatial as sp
from verdure.operators import zones as zn
from verdure.operators.mosaics import mosaic_blocks, mosaic_pixels
from verdure.plans import ingest as pi
from verdure.plans import zones as pz
from verdure.schemas import GEOM
from verdure.sources.scratch import materialize
from verdure.sources.sinks import read_stats_table

from .conftest import data_dir

DAY = dt.date(2024, 5, 2)
HEADER = (
    "path string, epsg int, x0 double, y0 double, res double, width int, height int, band_count int, dtype string, nodata double, block_size int"
)


def _header(path, block_size=2, width=4, height=3):
    return (path, 32631, 100.0, 200.0, 10.0, width, height, 1, "uint16", None, block_size)


def _blocks(path, values, size):
    """Blocks of a raster given as rows of samples, NULL beyond its edges."""
    height, width = len(values), len(values[0])
    sample = lambda row, col: values[row][col] if row < height and col < width else None
    return [
        (path, bx, by, [sample(by * size + k // size, bx * size + k % size) for k in range(size * size)])
        for by in range(-(-height // size))
        for bx in range(-(-width // size))
    ]


@pytest.mark.parametrize("red_size,nir_size", [(2, 2), (4, 2), (2, 4), (3, 2)])
def test_ndvi_covers_every_pixel_whatever_the_block_sizes(spark, red_size, nir_size):
    red = [[100 * (4 * row + col + 1) for col in range(4)] for row in range(3)]
    nir = [[50 * (4 * row + col + 3) for col in range(4)] for row in range(3)]
    red[1][2] = nir[1][2] = None
    names = ["31UAA_2024_5_2_B04.tif", "31UAA_2024_5_2_B08.tif"]
    headers = spark.createDataFrame([_header(names[0], red_size), _header(names[1], nir_size)], HEADER)
    delivered = _blocks(names[0], red, red_size) + _blocks(names[1], nir, nir_size)
    blocks = spark.createDataFrame(delivered + delivered[:1], "path string, bx int, by int, cells array<int>")
    got = {(r["gx"] - 10, r["gy"] + 20): r["ndvi"] for r in rs.ndvi_pixels(headers, blocks).collect()}
    assert len(got) == 12
    for row in range(3):
        for col in range(4):
            r, n = red[row][col], nir[row][col]
            assert got[(col, row)] == (None if r is None else pytest.approx((n - r) / (n + r), abs=1e-6))


def test_ndvi_of_undelivered_blocks_is_null(spark):
    names = ["31UAA_2024_5_2_B04.tif", "31UAA_2024_5_2_B08.tif"]
    headers = spark.createDataFrame([_header(n) for n in names], HEADER)
    blocks = spark.createDataFrame([(n, 0, 0, [5, 5, 5, 5]) for n in names], "path string, bx int, by int, cells array<int>")
    got = [r["ndvi"] for r in rs.ndvi_pixels(headers, blocks).collect()]
    assert len(got) == 12 and got.count(0.0) == 4 and got.count(None) == 8


def test_a_cover_is_complete_once_its_last_band_arrives(spark):
    selected = spark.createDataFrame([(1, 2024, 5, DAY, ["A", "B"])], "object_id long, year int, month int, date date, tiles array<string>")
    schema = "tile string, date date, band string, path string, epsg int, res double, band_count int, dtype string, nodata double"
    bands = [(t, DAY, b, f"{t}{b}", 32631, 10.0, 1, "uint16", None) for t in "AB" for b in ("B04", "B08")]
    complete = lambda n: ig.complete_months(ig.mosaic_inputs(selected, spark.createDataFrame(bands[:n], schema))).count()
    assert [complete(n) for n in (2, 3, 4)] == [0, 0, 1]


def test_clip_share_counts_the_area_outside_the_mosaic(spark):
    inputs = spark.createDataFrame([(1, 2024, 5, "a", 32631, 10.0)], "object_id long, year int, month int, path string, epsg int, res double")
    spans = spark.createDataFrame([(1, 32631, 10.0, 0, 0, 14), (1, 32631, 10.0, 0, 15, 19)], "object_id long, epsg int, res double, gy long, c0 long, c1 long")
    clipped = spark.createDataFrame([(1, 2024, 5, DAY, 0, 0, 0.5)], "object_id long, year int, month int, date date, gx long, gy long, ndvi float")
    row = ig.clip_qa(clipped, ig.area_sizes(inputs, spans)).first()
    assert row["nodata_pct_inside"] == 95.0 and row["valid_pixels"] == 1 and not row["passed"]


def test_areas_of_one_name_get_their_own_raster(spark):
    areas = spark.createDataFrame([("Oak  Hill", 1), (" oak hill", 2), (None, 3)], "name string, id long")
    got = areas.select(ig.raster_name(areas.name, areas.id, ig.F.lit(DAY))).collect()
    assert [r[0] for r in got] == ["oak_hill_1_2024_5_2_NDVI.tif", "oak_hill_2_2024_5_2_NDVI.tif", "area_3_2024_5_2_NDVI.tif"]


def test_requests_match_name_prefixes(spark):
    zones = spark.createDataFrame([(5, "Oak"), (2, "Oak Hill"), (3, "100% Wild"), (4, None)], "object_id long, park_name string")
    requests = spark.createDataFrame(
        [(1, "OAK"), (2, "oak "), (3, ""), (4, "%"), (5, "100%"), (6, None), (7, "o_k")], "request_id long, zone_query string"
    )
    got = {r["request_id"]: (r["n_matches"], r["object_id"], r["error"]) for r in zn.resolve_zones(requests, zones).collect()}
    none = (0, None, "no_match")
    assert got == {1: (2, 5, None), 2: (1, 2, None), 3: (3, 2, None), 4: none, 5: (1, 3, None), 6: none, 7: none}


def test_boundary_job_writes_its_four_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    validated = pz.prepare_zones(spark, root, scratch_dir)
    read = {name: spark.read.parquet(os.path.join(scratch_dir, name)) for name in ("repaired", "failures", "validated", "metrics")}
    counts = {r["metric"]: r["value"] for r in read["metrics"].collect()}
    assert counts["validated"] == read["validated"].count() == validated.count() > 0
    assert counts["failures"] == read["failures"].count()
    assert {"original_geom", "was_valid", "repair_success"} <= set(read["repaired"].columns)


def test_zonal_statistics_are_appended_and_empty_areas_rejected(spark, scratch_dir):
    stats = pi.zonal_stats(spark, data_dir("sf0.01"), scratch_dir)
    assert read_stats_table(spark, os.path.join(scratch_dir, "park_ndvi_stats")).count() == stats.count() > 0
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.join(stats, ["object_id", "year", "month"]).count() == 0


def test_an_area_of_fifty_tiles_gets_a_scene_from_a_day_that_covers_it(spark):
    """Unit strips side by side, and two wide footprints that together cover them all."""
    rect = lambda *at: [[float(at[i]), float(at[j])] for i, j in ((0, 1), (2, 1), (2, 3), (0, 3), (0, 1))]
    tiles = {f"S{i:02d}": rect(i, -1, i + 1, 2) for i in range(48)} | {"LEFT": rect(-1, -1, 30, 2), "REST": rect(29, -1, 49, 2)}
    geom = GEOM.simpleString()
    projected = spark.createDataFrame(
        [(1, name, 0, [[rect(0, 0, 48, 1)]], [[ring]]) for name, ring in tiles.items()] + [(2, "LEFT", 0, [[rect(0, 0, 1, 1)]], [[tiles["LEFT"]]])],
        f"object_id long, tile string, epsg int, zone_xy {geom}, tile_xy {geom}",
    )
    large = sp.large_areas(projected, sp.tile_overlap_area(projected))
    days = [(t, dt.date(2024, 5, 1), 10.0, True) for t in tiles if t != "S40" and t != "REST"]  # a gap at S40
    days += [(t, dt.date(2024, 5, 2), 40.0, True) for t in ("LEFT", "REST", "S03")]
    days += [(t, dt.date(2024, 5, 3), 1.0, t != "REST") for t in ("LEFT", "REST")]  # one can't be read
    days += [(t, dt.date(2024, 6, 3), 170.0, True) for t in ("LEFT", "REST")]  # too cloudy
    scores = spark.createDataFrame(days, "tile string, date date, score double, readable boolean")
    got = sc.select_large_scenes(large, scores).collect()
    assert [(r["object_id"], r["month"], sorted(r["tiles"]), r["date"].day, r["score"]) for r in got] == [(1, 5, ["LEFT", "REST"], 2, 40.0)]


def test_only_blocks_under_an_area_are_merged_and_large_ones_are_cut(spark):
    names = ["31UAA_2024_5_2_B04.tif", "31UAA_2024_5_2_B08.tif"]
    size = 300
    headers = spark.createDataFrame([(n, 32631, -50.0, 30.0, 1.0, size, size, 1, "uint16", None, size) for n in names], HEADER)
    cells = [[(r * size + c) % 60000 + 1 for r in range(size) for c in range(size)], [60000] * size * size]
    blocks = spark.createDataFrame([(n, 0, 0, c) for n, c in zip(names, cells)], "path string, bx int, by int, cells array<int>")
    inputs = spark.createDataFrame([("s", n[-7:-4], n, None) for n in names], "scene_key string, band string, path string, nodata double")
    merged = mosaic_blocks(inputs, headers, blocks)
    got = {(r["gx"], r["gy"]): (r["red"], r["nir"]) for r in mosaic_pixels(merged).collect()}
    assert got == {(c - 50, r - 30): ((r * size + c) % 60000 + 1, 60000) for r in range(size) for c in range(size)}
    assert merged.count() == 6
    wanted = spark.createDataFrame([("s", -1, 0)], "scene_key string, bx long, by long")
    assert mosaic_blocks(inputs, headers, blocks, wanted).select("bx", "by").collect() == [(-1, 0)]


def test_blocks_are_shuffled_only_to_merge_them(spark):
    names = ["31UAA_2024_5_2_B04.tif", "31UAA_2024_5_2_B08.tif"]
    headers = spark.createDataFrame([_header(n, 2, 2, 1) for n in names], HEADER)
    blocks = spark.createDataFrame([b for n in names for b in _blocks(n, [[1, 3]], 2)] + [(None, 0, 0, [1] * 4)], "path string, bx int, by int, cells array<int>")
    inputs = spark.createDataFrame([("s", n[-7:-4], n, None) for n in names] + [("s", "B04", None, None)], "scene_key string, band string, path string, nodata double")
    wanted = spark.createDataFrame([("s", 0, -1), ("s", 0, -1), (None, 0, -1)], "scene_key string, bx long, by long")
    merged = mosaic_blocks(materialize(inputs), headers, blocks, materialize(wanted))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert [(r["gx"], r["gy"], r["red"], r["nir"]) for r in mosaic_pixels(merged).orderBy("gx").collect()] == [(10, -20, 1, 1), (11, -20, 3, 3)]


def test_bands_are_shuffled_only_to_meet(spark):
    names = ["31UAA_2024_5_2_B04.tif", "31UAA_2024_5_2_B08.tif"]
    headers = spark.createDataFrame([_header(n, 2, 2, 1) for n in (*names, "31UAA_2024_5_3_B04.tif", None)], HEADER)
    blocks = spark.createDataFrame([(names[0], 0, 0, [1, 0, None, None])] * 2 + [(names[1], 0, 0, [3, None, None, None]), (None, 0, 0, [1] * 4)], "path string, bx int, by int, cells array<int>")
    ndvi = rs.ndvi_pixels(headers, blocks)
    plan = ndvi._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(tile" in plan
    assert [(r["tile"], r["gx"], r["ndvi"]) for r in ndvi.orderBy("gx").collect()] == [("31UAA", 10, 0.5), ("31UAA", 11, None)]

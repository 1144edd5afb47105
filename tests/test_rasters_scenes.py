"""Scene and band-raster jobs against their SQL statements, plus hand cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from verdure.functions.metadata import parse_percentages
from verdure.operators import rasters as rs
from verdure.operators import scenes as sc
from verdure.plans import rasters as pr
from verdure.plans import scenes as ps

from .conftest import assert_same, data_dir, duck, rows_of

JOBS = [
    (ps.scan_scene_listing, ps.SCAN_SCENE_LISTING_SQL),
    (ps.band_manifest, ps.BAND_MANIFEST_SQL),
    (pr.raster_inventory, pr.RASTER_INVENTORY_SQL),
    (pr.band_pixels, pr.BAND_PIXELS_SQL),
    (pr.pick_monthly_file, pr.PICK_MONTHLY_FILE_SQL),
    (pr.pair_bands, pr.PAIR_BANDS_SQL),
    (pr.check_band_alignment, pr.CHECK_BAND_ALIGNMENT_SQL),
    (pr.ndvi_pixels, pr.NDVI_PIXELS_SQL),
    (pr.ndvi_qa, pr.NDVI_QA_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql, digits=7)


def test_metadata_parsing_rules():
    # Made-up metadata documents for the test.
    ok = "<r><a><CLOUDY_PIXEL_PERCENTAGE>12.5</CLOUDY_PIXEL_PERCENTAGE><NODATA_PIXEL_PERCENTAGE>0</NODATA_PIXEL_PERCENTAGE></a></r>"
    no_nodata = "<r><CLOUDY_PIXEL_PERCENTAGE>12.5</CLOUDY_PIXEL_PERCENTAGE></r>"
    empty = "<r><CLOUDY_PIXEL_PERCENTAGE></CLOUDY_PIXEL_PERCENTAGE><NODATA_PIXEL_PERCENTAGE>1</NODATA_PIXEL_PERCENTAGE></r>"
    cut = "<r><CLOUDY_PIXEL_PERCENTAGE>12.5</CLOUDY_PIX"
    junk = "<r><CLOUDY_PIXEL_PERCENTAGE>n/a</CLOUDY_PIXEL_PERCENTAGE></r>"
    trailing = "<r></r><r></r>"
    assert parse_percentages(ok) == (12.5, 0.0, True)
    assert parse_percentages(no_nodata) == (12.5, 100.0, True)
    assert parse_percentages(empty) == (100.0, 1.0, True)
    for bad in (cut, junk, trailing, None):
        assert parse_percentages(bad) == (None, None, False)


def test_scene_scores_parse_files(spark):
    root = data_dir("sf0.1")
    scores = ps.scene_scores(spark, root)
    rows = scores.collect()
    assert len(rows) == duck(root).sql("SELECT count(DISTINCT path) FROM scene_files").fetchall()[0][0]
    for r in rows:
        if r["readable"]:
            assert r["score"] == pytest.approx(r["cloud_pct"] + r["nodata_pct"])
        else:
            assert r["score"] is None
    monthly = ps.scene_scores_by_tile_month(spark, root).collect()
    assert sum(r["n_scenes"] for r in monthly) == sum(1 for r in rows if r["date"] is not None)


def test_ndvi_hand_cases(spark):
    df = spark.createDataFrame(
        [(1000, 3000, None, None), (3000, 1000, None, None), (0, 0, None, None), (0, 500, 0.0, 0.0), (0, 500, 0.0, None), (700, 300, None, None)],
        "r int, n int, rnd double, nnd double",
    )
    got = [r[0] for r in df.select(rs.ndvi_value(df.r, df.n, df.rnd, df.nnd)).collect()]
    assert got[:5] == [0.5, -0.5, None, None, 1.0]
    assert got[5] == float(np.float32(-400) / np.float32(1000))
    assert float(got[5]) < -0.4


def test_ndvi_matches_float32_numpy(spark):
    rng = np.random.default_rng(7)
    red = rng.integers(0, 10000, 20000)
    nir = rng.integers(1, 10000, 20000)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(red, nir)], "r int, n int")
    got = np.array([r[0] for r in df.select(rs.ndvi_value(df.r, df.n, df.r.cast("double") * None, df.n.cast("double") * None)).collect()], dtype=np.float32)
    want = (nir.astype(np.float32) - red.astype(np.float32)) / (nir.astype(np.float32) + red.astype(np.float32))
    assert np.array_equal(got, want)


def test_weighted_cover_scores(spark):
    covers = spark.createDataFrame(
        [(1, 1, ["A", "B"]), (2, 1, ["A", "B", "C", "D", "E", "F"]), (3, 1, ["A", "X"])],
        "object_id long, cover_rank int, tiles array<string>",
    )
    d = dt.date(2024, 5, 2)
    scores = spark.createDataFrame(
        [("A", d, 10.0, True), ("B", d, 44.0, True), ("C", d, 10.0, True), ("D", d, 10.0, True),
         ("E", d, 10.0, True), ("F", d, 200.0, True), ("X", d, None, False)],
        "tile string, date date, score double, readable boolean",
    )
    got = {r["object_id"]: r["score"] for r in sc.cover_scores(covers, scores).collect()}
    assert got[1] == pytest.approx(24.0)
    assert got[3] is None
    scores2 = scores.replace(44.0, 10.0)
    got2 = {r["object_id"]: r["score"] for r in sc.cover_scores(covers, scores2).collect()}
    assert got2[2] == pytest.approx(10.0)


def test_best_day_and_selection(spark):
    rows = [(1, 1, dt.date(2024, 5, 2), 5.0), (1, 1, dt.date(2024, 5, 10), 5.0), (1, 2, dt.date(2024, 5, 3), 1.0)]
    scores = spark.createDataFrame(rows, "object_id long, cover_rank int, date date, score double")
    best = sc.best_day_per_cover(scores)
    assert {(r["cover_rank"], r["date"].day) for r in best.collect()} == {(1, 2), (2, 3)}
    covers = spark.createDataFrame([(1, 1, ["A"]), (1, 2, ["B"])], "object_id long, cover_rank int, tiles array<string>")
    for s1, want in ((150.0, 1), (150.5, 2)):
        b = spark.createDataFrame(
            [(1, 1, 2024, 5, dt.date(2024, 5, 2), s1), (1, 2, 2024, 5, dt.date(2024, 5, 3), 1.0)],
            "object_id long, cover_rank int, year int, month int, date date, score double",
        )
        assert [r["cover_rank"] for r in sc.select_scenes(b, covers).collect()] == [want]


def test_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    exact = {}
    for r in pr.ndvi_pixels(spark, root).where("ndvi IS NOT NULL").collect():
        exact.setdefault((r["tile"], r["date"]), []).append(float(r["ndvi"]))
    for r in pr.pixel_ndvi_quantiles_approx(spark, root).collect():
        vals = sorted(exact[(r["tile"], r["date"])])
        n = len(vals)
        assert r["n"] == n
        lo = np.searchsorted(vals, r["value"], side="left") + 1
        hi = np.searchsorted(vals, r["value"], side="right")
        assert lo - 0.01 * n <= r["p"] * n + 0.01 * n and hi >= r["p"] * n - 0.01 * n


def test_monthly_pick_prefers_text_order(spark):
    inv = spark.createDataFrame(
        [("T1_2025_11_9_B04.tif",), ("T1AAA_2025_11_9_B04.tif",), ("T1AAA_2025_11_10_B04.tif",)], "path string"
    )
    picked = rs.pick_monthly_file(rs.raster_inventory(inv, spark.createDataFrame([], "source_raster string")))
    assert rows_of(picked.select("path", "date")) == [("T1AAA_2025_11_9_B04.tif", dt.date(2025, 11, 9))]

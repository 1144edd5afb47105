"""Statistics appends, snapshots and the restartable scene-metadata stream."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from verdure.plans import outputs as po
from verdure.schemas import STATS_SCHEMA
from verdure.sources import sinks
from verdure.streaming.scenes import run_scene_metadata_stream

from .conftest import data_dir, duck, duck_rows, rows_of


def _stats_rows():
    day = dt.date(2023, 6, 15)
    # Made-up statistics rows: one name twice with different values, one NULL code.
    return [
        ("Alpha Park", "ALP", day, 2023, 6, 0.5, 0.1, 0.2, 0.8, 10, "alpha_park_2023_6_15_NDVI.tif"),
        ("Alpha Park", "ALP", day, 2023, 6, 0.6, 0.1, 0.2, 0.9, 11, "alpha_park_2023_6_15_NDVI.tif"),
        ("Beta Park", None, day, 2023, 6, 0.3, 0.0, 0.3, 0.3, 1, "beta_park_2023_6_15_NDVI.tif"),
    ]


def test_append_keeps_one_whole_row_per_raster_and_skips_loaded(spark, scratch_dir):
    rows = _stats_rows()
    batch = spark.createDataFrame(rows, STATS_SCHEMA)
    target = os.path.join(scratch_dir, "stats")
    assert sinks.append_stats(spark, batch, target) == 2
    assert sinks.append_stats(spark, batch, target) == 0
    table = sinks.read_stats_table(spark, target).collect()
    assert sorted(r["source_raster"] for r in table) == ["alpha_park_2023_6_15_NDVI.tif", "beta_park_2023_6_15_NDVI.tif"]
    for r in table:
        assert tuple(r) in rows
    assert any(r["park_code"] is None for r in table)


def test_append_job_loads_each_raster_once(spark):
    root = data_dir("sf0.01")
    got = po.append_stats(spark, root)
    assert got.columns[0] == "source_raster"
    con = duck(root)
    n_distinct = con.sql("SELECT count(DISTINCT source_raster) FROM stats_snapshot").fetchall()[0][0]
    rows = got.collect()
    assert len(rows) == n_distinct
    assert len({r["source_raster"] for r in rows}) == n_distinct
    delivered = {tuple(r) for r in con.sql(
        "SELECT source_raster, park_name, park_code, date, year, month, mean_ndvi, std_ndvi, min_ndvi, max_ndvi, valid_pixels FROM stats_snapshot"
    ).fetchall()}
    assert all(tuple(r) in delivered for r in rows)


def test_snapshot_round_trips_every_row(spark):
    root = data_dir("sf0.01")
    got = rows_of(po.export_snapshot(spark, root))
    want = duck_rows(
        duck(root),
        "SELECT park_name, park_code, date, year, month, mean_ndvi, std_ndvi, min_ndvi, max_ndvi, valid_pixels, source_raster FROM stats_snapshot",
    )
    assert got == want


def test_scene_stream_restarts_without_repeats(spark, scratch_dir):
    source = pq.read_table(os.path.join(data_dir("sf0.01"), "scene_files.parquet"))
    first_of_path = {}
    for i, p in enumerate(source.column("path").to_pylist()):
        first_of_path.setdefault(p, i)
    paths = sorted(first_of_path)
    assert len(paths) >= 3
    landing = os.path.join(scratch_dir, "landing")
    target = os.path.join(scratch_dir, "scores")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    os.makedirs(landing)

    def deliver(name, part):
        pq.write_table(source.take([first_of_path[p] for p in part]), os.path.join(landing, name))

    deliver("first.parquet", paths[:2])
    first = run_scene_metadata_stream(spark, landing, target, checkpoint)
    assert sorted(r["path"] for r in first.collect()) == paths[:2]
    # A second delivery that repeats one file already scored.
    deliver("second.parquet", paths[1:])
    second = run_scene_metadata_stream(spark, landing, target, checkpoint).collect()
    assert sorted(r["path"] for r in second) == paths
    third = run_scene_metadata_stream(spark, landing, target, checkpoint).collect()
    assert sorted(map(tuple, third), key=repr) == sorted(map(tuple, second), key=repr)

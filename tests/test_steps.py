"""Single steps from areas and requests to scenes and published rasters, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from verdure.operators import ingest as ig
from verdure.operators import scenes as sc
from verdure.operators import spatial as sp
from verdure.operators import zones as zn
from verdure.schemas import GEOM

from .conftest import rows_of

D = dt.date
COVERS = "object_id long, cover_rank int, tiles array<string>"
DAYS = "tile string, date date, score double, readable boolean"


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _tiles(spark, tiles):
    rows = [(name, 32611, json.dumps({"type": "Polygon", "coordinates": [square(*box)]})) for name, box in tiles.items()]
    return spark.createDataFrame(rows, "tile string, epsg int, footprint string")


def test_tile_index_has_boxes_and_must_not_be_empty(spark):
    index = _tiles(spark, {"11SKB": (-120.0, 37.0, -119.0, 38.0)})
    row = zn.read_tile_index(index).first()
    assert (row.tile, row.epsg, tuple(row.bbox)) == ("11SKB", 32611, (-120.0, 37.0, -119.0, 38.0))
    assert row.geom == [[square(-120.0, 37.0, -119.0, 38.0)]]
    with pytest.raises(ValueError, match="no rows"):
        zn.read_tile_index(index.limit(0))


def test_tiles_meet_areas_once_across_grid_cells(spark):
    # Boxes over several one-degree cells, a shared corner, a near miss, and a shape whose box
    # meets a tile that the shape itself doesn't.
    shapes = {
        1: [[square(0.5, 0.5, 3.5, 3.5)]],
        2: [[square(4.0, 4.0, 5.0, 5.0)]],
        3: [[[[0.0, 9.0], [3.0, 9.0], [0.0, 6.0], [0.0, 9.0]]]],
        4: None,
    }
    zones = spark.createDataFrame(list(shapes.items()), f"object_id long, geom {GEOM.simpleString()}").withColumn("bbox", zn.bbox_of(F.col("geom")))
    tiles = zn.read_tile_index(_tiles(spark, {"A": (-1.0, -1.0, 4.0, 4.0), "B": (3.5001, 0.0, 3.9, 3.0), "C": (2.0, 6.0, 3.0, 7.0), "D": (0.1, 6.5, 0.2, 7.0)}))
    assert rows_of(sp.zone_tile_join(zones, tiles)) == [(1, "A"), (2, "A"), (3, "D")]


def test_search_takes_signs_literally_and_ignores_case(spark):
    named = spark.createDataFrame([(1, "A", "Lake Land"), (2, "B", "PLAZA"), (3, None, None), (4, "C", "50% l_a")], "object_id long, unit_code string, unit_name string")
    found = lambda text: sorted(r.object_id for r in zn.search_zones(named, text).collect())
    assert (found("LA"), found("l_a"), found("%"), found("")) == ([1, 2], [4], [4], [1, 2, 3, 4])


def test_work_items_are_distinct_and_recorded_ones_are_done(spark):
    requests = spark.createDataFrame([(1, 2024, 5), (2, 2024, 5), (3, 2024, None), (4, 2024, 6), (5, 2024, 7)], "request_id long, year int, month int")
    resolved = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 10), (4, 11), (5, None)], "request_id long, object_id long")
    items = zn.work_grid(resolved, requests)
    assert rows_of(items) == [(10, 2024, 5, 2), (10, 2024, 6, 1), (11, 2024, 6, 1)]
    zones = spark.createDataFrame([(10, "X"), (11, None)], "object_id long, park_code string")
    done = spark.createDataFrame([("X", 2024, 5), ("X", 2024, 5), ("Y", 2024, 6), (None, 2024, 6)], "park_code string, year int, month int")
    assert rows_of(zn.pending_work(items, zones, done)) == [(10, 2024, 6), (11, 2024, 6)]
    assert zn.pending_work(items, zones, done, overwrite=True).count() == 3


def _scenes(spark):
    covers = spark.createDataFrame([(1, 1, ["A"]), (1, 2, ["B", "A"]), (2, 1, ["B", "A"])], COVERS)
    days = [("A", D(2024, 5, 1), 10.0, True), ("B", D(2024, 5, 1), 44.0, True), ("A", D(2024, 5, 9), 20.0, True), ("B", D(2024, 6, 1), 5.0, True)]
    return covers, spark.createDataFrame([*days, ("A", D(2024, 6, 1), None, False)], DAYS)


def test_common_days_have_a_scene_of_every_tile(spark):
    covers, days = _scenes(spark)
    may, later, june = ((d, d.year, d.month) for d in (D(2024, 5, 1), D(2024, 5, 9), D(2024, 6, 1)))
    want = [(1, 1, *may), (1, 1, *later), (1, 1, *june), (1, 2, *may), (1, 2, *june), (2, 1, *may), (2, 1, *june)]
    # A tile's scene may be listed more than once.
    assert rows_of(sc.common_days(covers, days.unionByName(days))) == sorted(want, key=repr)


def test_score_cache_keeps_values_and_never_holds_failures(spark):
    covers, days = _scenes(spark)
    cache = spark.createDataFrame([(["A"], D(2024, 5, 1), 99.0)], "tiles array<string>, date date, score double")
    once = sc.refresh_score_cache(cache, covers, days)
    # The first tile weighs 1 and the second 0.7; June has an unreadable scene.
    want = {(("A",), D(2024, 5, 1)): 99.0, (("A",), D(2024, 5, 9)): 20.0, (("B", "A"), D(2024, 5, 1)): (44.0 + 0.7 * 10.0) / 1.7}
    read = lambda df: {(tuple(r.tiles), r.date): r.score for r in df.collect()}
    assert read(once) == pytest.approx(want) and once.count() == 3
    repaired = days.where("readable").unionByName(spark.createDataFrame([("A", D(2024, 6, 1), 5.0, True)], DAYS))
    assert read(sc.refresh_score_cache(once, covers, repaired)) == pytest.approx({**want, (("A",), D(2024, 6, 1)): 5.0, (("B", "A"), D(2024, 6, 1)): 5.0})


def test_held_cover_needs_both_bands_of_every_tile_on_one_day(spark):
    files = [("A", "B04", 1), ("A", "B08", 1), ("B", "B04", 1), ("B", "B08", 2), ("A", "B04", 3), ("A", "B08", 3), ("B", "B04", 3), ("B", "B08", 3), ("B", "B08", 3)]
    inventory = spark.createDataFrame([("raw", t, b, D(2024, 5, d), None) for t, b, d in files], "stage string, tile string, band string, date date, error string")
    covers = _scenes(spark)[0]
    got = sc.locally_available_cover(covers, sc.held_scenes(inventory))
    assert rows_of(got) == rows_of(spark.createDataFrame([(1, 2024, 5, 1, ["A"], D(2024, 5, 1)), (2, 2024, 5, 1, ["B", "A"], D(2024, 5, 3))], got.schema))


def test_mosaic_inputs_must_exist_and_agree(spark):
    schema = "object_id long, year int, month int, band string, path string, epsg int, res double, band_count int, dtype string"
    same, other = (32611, 10.0, 1, "uint16"), (32611, 10.0, 1, "float32")
    rows = [("B04", "a", *same), ("B04", "b", *same), ("B08", "a", *same), ("B08", "b", *other), ("B02", None, None, None, None, None)]
    got = ig.check_mosaic_inputs(spark.createDataFrame([(1, 2024, 5, *r) for r in rows], schema))
    assert {r.band: (r.n_inputs, r.error) for r in got.collect()} == {"B04": (2, None), "B08": (2, "mismatch"), "B02": (0, "no_inputs")}

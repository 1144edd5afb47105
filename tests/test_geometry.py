"""Geometry, rasterising, covers and mosaics on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from verdure.functions import projection as pj
from verdure.operators import ingest as ig
from verdure.operators import spatial as sp
from verdure.operators import zones as zn
from verdure.schemas import GEOM

from .conftest import rows_of


def rect(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_duplicates_flag_lower_ids(spark):
    import json

    shapes = {
        1: {"type": "Polygon", "coordinates": [rect(0, 0, 1, 1)]},
        2: {"type": "Polygon", "coordinates": [[[1, 0], [1, 1], [0, 1], [0, 0], [1, 0]]]},
        3: {"type": "MultiPolygon", "coordinates": [[[[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]]]},
        4: {"type": "Polygon", "coordinates": [rect(5, 5, 6, 6)]},
    }
    rows = [(k, "C", f"N{k}", "T", json.dumps(v), "EPSG:4326") for k, v in shapes.items()]
    rows.append((5, "C", "N5", "T", None, "EPSG:4326"))
    rows.append((6, "C", "N6", "T", json.dumps({"type": "Polygon", "coordinates": [rect(7, 7, 8, 8)]}), "EPSG:3857"))
    rows.append((7, "C", "N7", "T", json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]]}), "EPSG:4326"))
    raw = spark.createDataFrame(rows, "object_id long, unit_code string, unit_name string, unit_type string, geometry string, crs string")
    repaired = zn.repair_zones(zn.read_zones(raw))
    dups = zn.duplicate_zones(repaired)
    assert rows_of(dups) == [(1, 3), (2, 3)]
    failures = zn.zone_qa_failures(repaired, dups)
    assert set(rows_of(failures.select("object_id", "reason"))) == {
        (1, "DUPLICATE_GEOMETRY"), (2, "DUPLICATE_GEOMETRY"), (5, "NULL_GEOMETRY"), (6, "CRS_MISMATCH"),
    }
    validated = zn.validated_zones(repaired, failures)
    assert sorted(r["object_id"] for r in validated.collect()) == [3, 4, 7]
    bow = [r for r in repaired.collect() if r["object_id"] == 7][0]
    assert bow["was_valid"] is False and bow["repair_success"] is True
    assert bow["repaired_area"] == pytest.approx(2.0)


def test_utm_projection_of_the_zone_origin(spark):
    df = spark.createDataFrame([(-117.0, 0.0)], "lon double, lat double")
    epsg = pj.utm_epsg(F.col("lon"), F.col("lat"))
    x, y = pj.to_utm(F.col("lon"), F.col("lat"), epsg)
    row = df.select(epsg.alias("e"), x.alias("x"), y.alias("y")).first()
    assert row["e"] == 32611
    assert row["x"] == pytest.approx(500000.0, abs=1e-6)
    assert row["y"] == pytest.approx(0.0, abs=1e-6)


def test_projection_round_trip(spark):
    df = spark.createDataFrame([(-119.5, 37.7, 32611), (10.3, -33.2, 32732)], "lon double, lat double, epsg int")
    x, y = pj.to_utm(F.col("lon"), F.col("lat"), F.col("epsg"))
    back = pj.inverse_steps(df.withColumn("x", x).withColumn("y", y), "x", "y", "epsg", "lon2", "lat2")
    for r in back.collect():
        assert r["lon2"] == pytest.approx(r["lon"], abs=1e-10)
        assert r["lat2"] == pytest.approx(r["lat"], abs=1e-10)


def _planar(spark, shapes):
    return spark.createDataFrame([(i, 0, 1.0, g) for i, g in shapes], f"object_id long, epsg int, res double, xy {GEOM.simpleString()}")


def test_rasterize_marks_every_touched_pixel(spark):
    # y is negated on the pixel grid, so shapes are written with negative y.
    square = [[[[x, -y] for x, y in rect(0.6, 0.6, 2.4, 2.4)]]]
    holed = [[[[x, -y] for x, y in rect(0.5, 0.5, 4.5, 4.5)], [[x, -y] for x, y in rect(1.5, 1.5, 3.5, 3.5)]]]
    px = sp.rasterize_planar(_planar(spark, [(1, square), (2, holed)]))
    counts = {r["object_id"]: r["n"] for r in px.groupBy("object_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 9, 2: 24}


def test_overlap_areas_positions_and_covers(spark):
    zone = [[rect(0, 0, 10, 10)]]
    tiles = {"A": rect(-1, -1, 4, 11), "B": rect(3, -1, 11, 11), "C": rect(-1, -1, 11, 11)}
    projected = spark.createDataFrame(
        [(1, name, 0, zone, [[ring]]) for name, ring in tiles.items()],
        f"object_id long, tile string, epsg int, zone_xy {GEOM.simpleString()}, tile_xy {GEOM.simpleString()}",
    )
    overlaps = sp.tile_overlap_area(projected)
    got = {r["tile"]: (round(r["area_m2"], 6), r["tile_pos"]) for r in overlaps.collect()}
    assert got == {"A": (40.0, 0), "B": (70.0, 1), "C": (100.0, 2)}
    covers = sp.enumerate_covers(projected, overlaps).orderBy("cover_rank").collect()
    assert [r["tiles"] for r in covers] == [["C"], ["A", "B"], ["A", "C"], ["B", "C"], ["A", "B", "C"]]


def test_an_area_with_too_many_tiles_has_no_cover_and_leaves_others_alone(spark):
    tiles = [(1, f"S{i:02d}", 0, [[rect(0, 0, 17, 1)]], [[rect(i, -1, i + 1, 2)]]) for i in range(17)]
    tiles.append((2, "Z", 0, [[rect(0, 0, 1, 1)]], [[rect(-1, -1, 2, 2)]]))
    projected = spark.createDataFrame(tiles, f"object_id long, tile string, epsg int, zone_xy {GEOM.simpleString()}, tile_xy {GEOM.simpleString()}")
    assert [r["object_id"] for r in sp.enumerate_covers(projected, sp.tile_overlap_area(projected)).collect()] == [2]


def test_covers_of_an_area_with_many_tiles_match_brute_force(spark):
    # Fifteen unit strips side by side and one footprint over all of them:
    # 2^16 - 1 subsets, more than one task's share, all ranked in one order.
    zone = [[rect(0, 0, 15, 1)]]
    tiles = {f"S{i:02d}": rect(i, -1, i + 1, 2) for i in range(15)}
    tiles["Z"] = rect(-1, -1, 16, 2)
    projected = spark.createDataFrame(
        [(1, name, 0, zone, [[ring]]) for name, ring in tiles.items()],
        f"object_id long, tile string, epsg int, zone_xy {GEOM.simpleString()}, tile_xy {GEOM.simpleString()}",
    )
    overlaps = sp.tile_overlap_area(projected)
    names = [r["tile"] for r in overlaps.orderBy("tile_pos").collect()]
    assert names == [f"S{i:02d}" for i in range(15)] + ["Z"]
    n = len(names)
    want = []
    for s in range(1, 1 << n):
        pos = [i for i in range(n) if s >> i & 1]
        if s >> 15 & 1 or s == (1 << 15) - 1:
            want.append((len(pos), pos))
    want.sort()
    got = sp.enumerate_covers(projected, overlaps).select("cover_rank", "tiles").collect()
    by_rank = sorted((r["cover_rank"], r["tiles"]) for r in got)
    assert [r for r, _ in by_rank] == list(range(1, len(want) + 1))
    assert [t for _, t in by_rank] == [[names[i] for i in pos] for _, pos in want]


def test_mosaic_takes_first_valid_by_path(spark):
    headers = spark.createDataFrame(
        [("A.tif", 32611, 0.0, 0.0, 1.0, 3, 1, 1, "uint16", None, 4), ("B.tif", 32611, 1.0, 0.0, 1.0, 3, 1, 1, "uint16", None, 4)],
        "path string, epsg int, x0 double, y0 double, res double, width int, height int, band_count int, dtype string, nodata double, block_size int",
    )
    cells_a = [5, 0, 7, None] + [None] * 12
    cells_b = [8, 9, 4, None] + [None] * 12
    blocks = spark.createDataFrame([("A.tif", 0, 0, cells_a), ("B.tif", 0, 0, cells_b)], "path string, bx int, by int, cells array<int>")
    inputs = spark.createDataFrame(
        [("s", "B04", "A.tif", None), ("s", "B04", "B.tif", None)], "scene_key string, band string, path string, nodata double"
    )
    mosaic = ig.scene_mosaics(inputs, headers, blocks).orderBy("gx").collect()
    assert [r["red"] for r in mosaic] == [5, 8, 7, 4]


def test_overview_skips_nodata(spark):
    clipped = spark.createDataFrame(
        [(1, 2024, 6, 10, 20, 0.25), (1, 2024, 6, 11, 20, 0.75), (1, 2024, 6, 10, 21, 0.5), (1, 2024, 6, 11, 21, None)],
        "object_id long, year int, month int, gx long, gy long, ndvi float",
    )
    levels = {r["level"]: r["value"] for r in ig.build_overviews(clipped, (2,)).collect()}
    assert levels == {2: pytest.approx(0.5)}


def test_zonal_stats_drop_low_and_missing_values(spark):
    clipped = spark.createDataFrame(
        [(1, 2024, 6, dt.date(2024, 6, 5), i, 0, v) for i, v in enumerate([0.25, 0.5, 0.75, -0.5, None])],
        "object_id long, year int, month int, date date, gx long, gy long, ndvi float",
    )
    clipped = clipped.withColumn("spans", F.array(F.struct("gy", "gx", F.array("ndvi").alias("ndvi"))))
    zones = spark.createDataFrame([(1, "Z", "Zone")], "object_id long, park_code string, park_name string")
    row = ig.zonal_stats(clipped, zones).first()
    assert (row["mean_ndvi"], row["min_ndvi"], row["max_ndvi"], row["valid_pixels"]) == (pytest.approx(0.5), 0.25, 0.75, 3)
    assert row["std_ndvi"] == pytest.approx(0.204124, abs=1e-6)
    named = ig.statistics_rows(ig.zonal_stats(clipped, zones)).first()
    assert named["source_raster"] == "zone_1_2024_6_5_NDVI.tif"


def test_exact_minus_point_four_is_dropped(spark):
    clipped = spark.createDataFrame([(1, 2024, 6, dt.date(2024, 6, 5), 0, 0, 700, 300)], "object_id long, year int, month int, date date, gx long, gy long, r int, n int")
    from verdure.operators.rasters import ndvi_value

    none = F.lit(None).cast("double")
    with_ndvi = clipped.withColumn("ndvi", ndvi_value(F.col("r"), F.col("n"), none, none))
    assert ig.statistics_pixels(with_ndvi).count() == 0

"""Jobs that take clipped rasters and mosaics as whole blocks, without a row for each pixel."""

from __future__ import annotations

import numpy as np
from verdure.operators import ingest as ig

W, H, X0, Y0 = 530, 3, 40_000, -360_000
NAN = float("nan")


def _clips(spark):
    """Three rows of pixels in two pieces each: the first starts outside the mosaic, and one pixel has no NDVI."""
    grid = np.round(np.linspace(0, 1, W * H), 3).astype(np.float32).reshape(H, W)
    grid[1, 5] = np.nan
    value = lambda r, c: None if np.isnan(grid[r, c]) else float(grid[r, c])
    piece = lambda first, after: [(Y0 + r, X0 + first, [value(r, c) for c in range(first, after)]) for r in range(H)]
    outside = [(Y0 + H, X0 - 2, [NAN, NAN]), *((y, x - 2, [NAN, NAN, *v]) for y, x, v in piece(0, 300))]
    rows = [(7, 2023, 6, outside), (7, 2023, 6, piece(300, W))]
    return grid, spark.createDataFrame(rows, "object_id long, year int, month int, spans array<struct<gy: long, gx: long, ndvi: array<float>>>")


def test_mosaic_pixels_of_each_band_come_from_blocks(spark):
    side = ig.SIDE**2
    red, nir = [5, None, 7] + [None] * (side - 3), [1] * side
    blocks = spark.createDataFrame(
        [("s", 2, -1, red, nir, [True] * 3 + [False] * (side - 3), [True] + [False] * (side - 1))],
        "scene_key string, bx long, by long, red array<int>, nir array<int>, in_red array<boolean>, in_nir array<boolean>",
    )
    inputs = spark.createDataFrame([(k, 2023, 6, band, "s") for k in (1, 2) for band in ("B04", "B08")], "object_id long, year int, month int, band string, scene_key string")
    got = sorted(tuple(r) for r in ig.mosaic_bands(blocks, inputs).where("object_id = 2").drop("object_id", "year", "month").collect())
    assert got == [("B04", 512, -256, 5), ("B04", 513, -256, None), ("B04", 514, -256, 7), ("B08", 512, -256, 1)]

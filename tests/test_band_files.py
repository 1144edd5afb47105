"""GeoTIFF files read into blocks equal the samples they were written from."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

from verdure.functions import geotiff
from verdure.sources.band_files import load_band_files


def test_blocks_equal_the_written_samples(spark, scratch_dir):
    rng, want = np.random.default_rng(4), {}
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    layouts = [(None, False), (None, True), (16, False), (128, True)]
    for n, (height, width) in enumerate([(1, 65), (200, 130), (64, 64), (129, 1)]):
        for m, (tile, deflate) in enumerate(layouts):
            data = rng.integers(0, 65536, (height, width)).astype(np.uint16)
            name, nodata = f"r{n}{m}.tif", [None, 0.0, 65535.0, -1.5][m]
            with open(os.path.join(folder, name), "wb") as file:
                file.write(geotiff.encode(data, 399960.0, 4000020.5, 10.0, 32611, nodata, tile, deflate))
            want[name] = (data, nodata)
    # Damaged on purpose: no TIFF, cut off in its description, cut off in its samples. Spark doesn't list empty files.
    good = geotiff.encode(np.ones((300, 70), np.uint16), 0.0, 0.0, 10.0, 32611)
    raw = geotiff.encode(np.ones((300, 70), np.uint16), 0.0, 0.0, 10.0, 32611, deflate=False)
    for name, content in {"text.tif": b"hello", "empty.tif": b"", "head.tif": good[:60], "tail.tif": raw[:-9000], "notes.txt": b"x"}.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    got = {}
    for r in load_band_files(spark, folder, scratch_dir).collect():
        assert (r.epsg, r.x0, r.y0, r.res, r.height, r.width) == (32611, 399960.0, 4000020.5, 10.0, *want[r.path][0].shape) and r.nodata == want[r.path][1]
        assert (r.path, r.bx, r.by) not in got
        got[r.path, r.bx, r.by] = r.cells
    assert len(got) == sum(-(-d.shape[0] // 64) * -(-d.shape[1] // 64) for d, _ in want.values())
    for (path, bx, by), cells in got.items():
        part = want[path][0][by * 64 : by * 64 + 64, bx * 64 : bx * 64 + 64]
        padded = np.full((64, 64), None, object)
        padded[: part.shape[0], : part.shape[1]] = part
        assert cells == padded.ravel().tolist()
    reasons = {r.path: r.reason for r in spark.read.parquet(os.path.join(scratch_dir, "unreadable")).collect()}
    assert reasons.keys() == {"text.tif", "head.tif", "tail.tif"} and all(reasons.values())


def test_description_reads_no_samples():
    file = geotiff.encode(np.ones((512, 512), np.uint16), 0.0, 0.0, 10.0, 32611, tile=128, deflate=False)
    read = []
    raster = geotiff.describe(lambda at, size: read.append(size) or file[at : at + size])
    assert sum(read) < 1000
    geotiff.read_rows(raster, lambda at, size: read.append(size) or file[at : at + size], 130, 200)
    assert read[-4:] == [2 * 128 * 128] * 4 and len(read) < 20
    wide = bytearray(file)
    wide[wide.index(struct.pack("<HHI", geotiff.BANDS, 3, 1)) + 8] = 3
    with pytest.raises(ValueError, match="one band"):
        geotiff.describe(lambda at, size: bytes(wide[at : at + size]))

"""The bands-to-statistics chain against a brute-force NumPy version.

Spark chooses the scenes and rasterises the areas (both tested on their
own); NumPy then rebuilds every chosen mosaic straight from the block table,
computes float32 NDVI, clips it with the area's mask and reduces it. Clipped
pixels and zonal statistics must match the Spark jobs exactly.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from verdure.operators import ingest as ig
from verdure.operators import spatial as sp
from verdure.plans import ingest as pi
from verdure.plans import spatial as psp

from .conftest import data_dir

NAME = re.compile(r"^(\d{2}[A-Z]{3})_(\d{4})_(\d{1,2})_(\d{1,2})_(B04|B08)\.tif$")


def _rasters(root: str) -> dict[str, dict]:
    """Every band raster of ``root`` as a full (height, width) array, NaN where NULL."""
    headers = pq.read_table(os.path.join(root, "band_headers.parquet")).to_pylist()
    blocks = pq.read_table(os.path.join(root, "band_blocks.parquet")).to_pylist()
    out = {}
    for h in headers:
        m = NAME.match(h["path"])
        if not m:
            continue
        tile, y, mo, d, band = m.groups()
        out[h["path"]] = {
            **h,
            "tile": tile,
            "date": (int(y), int(mo), int(d)),
            "band": band,
            "gx0": math.floor(h["x0"] / h["res"] + 0.5),
            "gy0": math.floor(-h["y0"] / h["res"] + 0.5),
            "data": np.full((h["height"], h["width"]), np.nan),
        }
    for b in blocks:
        r = out.get(b["path"])
        if r is None:
            continue
        size = r["block_size"]
        cells = np.array([np.nan if v is None else v for v in b["cells"]], dtype=float).reshape(size, size)
        r0, c0 = b["by"] * size, b["bx"] * size
        rows = min(size, r["height"] - r0)
        cols = min(size, r["width"] - c0)
        if rows > 0 and cols > 0:
            r["data"][r0 : r0 + rows, c0 : c0 + cols] = cells[:rows, :cols]
    return out


def _mosaic(inputs: list[dict]) -> tuple[dict, int, int, np.ndarray, np.ndarray]:
    """First valid sample by path over the joint extent, and the covered-pixel mask."""
    gx0 = min(r["gx0"] for r in inputs)
    gy0 = min(r["gy0"] for r in inputs)
    w = max(r["gx0"] + r["width"] for r in inputs) - gx0
    h = max(r["gy0"] + r["height"] for r in inputs) - gy0
    value = np.full((h, w), np.nan)
    covered = np.zeros((h, w), dtype=bool)
    for r in sorted(inputs, key=lambda r: r["path"]):
        ys, xs = r["gy0"] - gy0, r["gx0"] - gx0
        window = value[ys : ys + r["height"], xs : xs + r["width"]]
        d = r["data"]
        empty = 0.0 if r["nodata"] is None else r["nodata"]
        valid = ~np.isnan(d) & (d != empty)
        take = np.isnan(window) & valid
        window[take] = d[take]
        covered[ys : ys + r["height"], xs : xs + r["width"]] = True
    return {"epsg": inputs[0]["epsg"], "res": inputs[0]["res"]}, gx0, gy0, value, covered


def _ndvi(red: float, nir: float) -> float | None:
    if math.isnan(red) or math.isnan(nir):
        return None
    r, n = np.float32(red), np.float32(nir)
    total = n + r
    if total == 0:
        return None
    return float(np.float32((n - r) / total))


@pytest.fixture(scope="module")
def chain(spark):
    root = data_dir("sf0.01")
    plan = pi.ingest_plan(spark, root)
    return root, plan


def _brute_clip(root, plan):
    rasters = _rasters(root)
    selected = plan.selected.collect()
    masks = {}
    wanted = {s["object_id"] for s in selected}
    spark = plan.clipped.sparkSession
    zones = plan.zones.where(plan.zones["object_id"].isin(list(wanted)))
    pairs = sp.zone_tile_join(zones, psp.read_tile_index(spark, root))
    for m in sp.rasterize_zones(sp.zone_grids(zones, pairs, psp.raster_grids(spark, root))).collect():
        masks.setdefault((m["object_id"], m["epsg"], m["res"]), []).append((m["gx"], m["gy"]))

    rows = {}
    for s in selected:
        day = (s["date"].year, s["date"].month, s["date"].day)
        per_band = {}
        for band in ("B04", "B08"):
            per_band[band] = [r for r in rasters.values() if r["tile"] in s["tiles"] and r["date"] == day and r["band"] == band]
        if not per_band["B04"] or not per_band["B08"]:
            continue
        everyone = per_band["B04"] + per_band["B08"]
        if len({(r["epsg"], r["res"], r["band_count"], r["dtype"]) for r in per_band["B04"]}) > 1:
            continue
        if len({(r["epsg"], r["res"], r["band_count"], r["dtype"]) for r in per_band["B08"]}) > 1:
            continue
        grid, gx0, gy0, _, covered = _mosaic(everyone)
        _, rx0, ry0, red, _ = _mosaic(per_band["B04"])
        _, nx0, ny0, nir, _ = _mosaic(per_band["B08"])
        for gx, gy in masks.get((s["object_id"], grid["epsg"], grid["res"]), []):
            i, j = gy - gy0, gx - gx0
            if not (0 <= i < covered.shape[0] and 0 <= j < covered.shape[1] and covered[i, j]):
                continue

            def sample(a, ox, oy):
                ii, jj = gy - oy, gx - ox
                if 0 <= ii < a.shape[0] and 0 <= jj < a.shape[1]:
                    return a[ii, jj]
                return np.nan

            rows[(s["object_id"], s["year"], s["month"], gx, gy)] = _ndvi(sample(red, rx0, ry0), sample(nir, nx0, ny0))
    return rows


def test_clip_and_zonal_stats_match_brute_force(chain):
    root, plan = chain
    want = _brute_clip(root, plan)
    got = {(r["object_id"], r["year"], r["month"], r["gx"], r["gy"]): r["ndvi"] for r in plan.clipped.collect()}
    assert len(want) > 1000
    assert got.keys() == want.keys()
    diffs = [k for k in want if (got[k] is None) != (want[k] is None) or (got[k] is not None and got[k] != want[k])]
    assert not diffs, diffs[:5]

    groups = {}
    for (oid, y, m, _, _), v in want.items():
        if v is not None and v >= -0.4:
            groups.setdefault((oid, y, m), []).append(v)
    stats = {(r["object_id"], r["year"], r["month"]): r for r in ig.zonal_stats(plan.clips, plan.zones).collect()}
    assert stats.keys() == groups.keys()
    for key, values in groups.items():
        a = np.array(values)
        r = stats[key]
        assert r["valid_pixels"] == len(a)
        assert r["mean_ndvi"] == pytest.approx(a.mean(), abs=1e-12)
        assert r["std_ndvi"] == pytest.approx(a.std(), abs=1e-9)
        assert r["min_ndvi"] == a.min() and r["max_ndvi"] == a.max()

"""The STAC catalog and the writer behind it, on invented rasters."""

from __future__ import annotations

import json
import os
from verdure.operators.scenes import tile_day_scores

RASTERS = "name string, key string, west double, south double, east double, north double"


def read(folder, *path):
    with open(os.path.join(folder, "stac", *path)) as file:
        return json.load(file)


def test_a_tile_day_has_its_best_readable_scene_of_any_sequence(spark):
    rows = [("t/1/metadata.xml", "A", 30.0, True), ("t/0/metadata.xml", "B", None, False), ("t/1/metadata.xml", "B", 9.0, True), ("t/0/metadata.xml", "C", None, False)]
    scores = spark.createDataFrame(rows, "path string, tile string, score double, readable boolean").selectExpr("*", "DATE'2024-01-01' AS date")
    assert {r["tile"]: (r["score"], r["readable"]) for r in tile_day_scores(scores).collect()} == {"A": (30.0, True), "B": (9.0, True), "C": (None, False)}

"""Validity, repair and equality of shapes, on small hand-made ones and on long boundaries."""

from __future__ import annotations

import math

import pytest
from verdure.operators import shapes as sh
from verdure.operators import zones as zn
from verdure.schemas import GEOM


def rect(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def ring(*points):
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def _frame(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), f"object_id long, geom {GEOM.simpleString()}")


BOW_TIE = [[ring((0, 0), (2, 2), (2, 0), (0, 2))]]
VALID = {
    "square": [[rect(0, 0, 1, 1)]],
    "clockwise": [[rect(0, 0, 1, 1)[::-1]]],
    "repeated vertices": [[[[0.0, 0.0], [0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [4.0, 4.0], [0.0, 0.0]]]],
    "vertex on an edge": [[ring((0, 0), (1, 0), (2, 0), (2, 2), (0, 2))]],
    "hole": [[rect(0, 0, 4, 4), rect(1, 1, 2, 2)]],
    "two holes": [[rect(0, 0, 9, 4), rect(1, 1, 2, 2), rect(3, 1, 4, 2)]],
    "hole that touches its shell at a point": [[rect(0, 0, 4, 4), ring((0, 2), (1, 1), (1, 3))]],
    "parts side by side": [[rect(0, 0, 1, 1)], [rect(2, 0, 3, 1)]],
    "parts that share a corner": [[rect(0, 0, 1, 1)], [rect(1, 1, 2, 2)]],
    "island in a lake": [[rect(0, 0, 9, 9), rect(1, 1, 8, 8)], [rect(2, 2, 7, 7), rect(3, 3, 4, 4)]],
    "upright sliver": [[ring((0, 0), (1e-9, 0), (1e-9, 50), (0, 50))]],
}
INVALID = {
    "bow tie": BOW_TIE,
    "hole across the shell": [[rect(0, 0, 4, 4), rect(3, 3, 5, 5)]],
    "hole outside the shell": [[rect(0, 0, 4, 4), rect(5, 5, 6, 6)]],
    "hole in a hole": [[rect(0, 0, 9, 9), rect(1, 1, 8, 8), rect(2, 2, 3, 3)]],
    "hole around the shell": [[rect(1, 1, 2, 2), rect(0, 0, 4, 4)]],
    "parts that overlap": [[rect(0, 0, 2, 2)], [rect(1, 1, 3, 3)]],
    "part inside a part": [[rect(0, 0, 9, 9)], [rect(1, 1, 3, 3)]],
    "equal parts": [[rect(0, 0, 2, 2)], [rect(0, 0, 2, 2)]],
    # Together they are one part, as the usual standard for such shapes has it.
    "parts that share an edge": [[rect(0, 0, 1, 1)], [rect(1, 0, 2, 1)]],
    "ring that touches itself": [[ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))]],
    "spike": [[ring((0, 0), (4, 0), (4, 4), (4, 9), (4, 4), (0, 4))]],
    "too few vertices": [[[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]]],
    "open ring": [[rect(0, 0, 1, 1)[:-1]]],
    "no area": [[ring((0, 0), (1, 1), (2, 2))]],
    "no polygon": [],
    "empty polygon": [[]],
}


def test_validity_rules(spark):
    shapes = {**VALID, **INVALID, "none": None}
    names = list(shapes)
    found = {names[r.object_id] for r in sh.invalid_shapes(_frame(spark, shapes.values())).collect()}
    assert found == set(INVALID)


def _coast(n, dent=None):
    """A closed boundary of ``n`` edges around a bay-like outline, with one vertex moved."""
    at = [2 * math.pi * i / n for i in range(n)]
    pts = [((1 + 0.3 * math.sin(9 * t)) * math.cos(t) - 119, (1 + 0.3 * math.sin(9 * t)) * math.sin(t) + 37) for t in at]
    if dent is not None:
        pts[dent] = (-119.0 - (pts[dent][0] + 119.0), 37.0 - (pts[dent][1] - 37.0))
    return [[ring(*pts)]]


def test_long_boundaries_are_checked_in_parts(spark):
    frame = _frame(spark, [_coast(50_000), _coast(50_000, dent=7), _coast(300), _coast(300, dent=7)])
    assert {r.object_id for r in sh.invalid_shapes(frame).collect()} == {1, 3}
    facts = {r.object_id: r for r in sh.shape_facts(frame.where("object_id IN (0, 2)")).collect()}
    # The integral of r²/2 over the full turn.
    assert facts[0].area == pytest.approx(math.pi * 1.045, rel=1e-6) and facts[0].shape_key != facts[2].shape_key


def test_equal_sets_of_points_share_a_key(spark):
    square = [
        [[rect(0, 0, 1, 1)]], [[ring((1, 0), (1, 1), (0, 1), (0, 0))]], [[ring((0, 0), (0, 1), (1, 1), (1, 0))]],
        [[ring((0.5, 0), (1, 0), (1, 0), (1, 1), (0.25, 1), (0, 1), (-0.0, 0))]],
    ]
    slanted = [[[ring((0, 0), (1, 0.3333333), (0.2, 0.9))]], [[ring((0, 0), (0.37, 0.37 * 0.3333333), (1, 0.3333333), (0.2, 0.9))]]]
    holed = [rect(0, 0, 9, 9), rect(1, 1, 2, 2), rect(3, 3, 4, 4)]
    islands = [[holed, [rect(20, 0, 21, 1)]], [[rect(20, 0, 21, 1)], [holed[0], holed[2][::-1], holed[1]]]]
    others = [[[rect(0, 0, 2, 1)]], [holed], [[holed[0]], [rect(20, 0, 21, 1)]], [[holed[0]]]]
    keys = [r.shape_key for r in sh.shape_facts(_frame(spark, [*square, *slanted, *islands, *others])).orderBy("object_id").collect()]
    assert len(set(keys[:4])) == len(set(keys[4:6])) == len(set(keys[6:8])) == 1
    assert len(set(keys)) == 3 + len(others)


def test_only_invalid_shapes_are_rebuilt(spark):
    given = [VALID["vertex on an edge"], BOW_TIE, INVALID["spike"], INVALID["no area"], None, INVALID["parts that share an edge"], [[rect(0, 0, 2, 1)]]]
    frame = _frame(spark, given).selectExpr("object_id", "'c' AS unit_code", "'n' AS unit_name", "'t' AS unit_type", "'EPSG:4326' AS crs", "geom")
    rows = zn.repair_zones(frame).orderBy("object_id").collect()
    assert [r.was_valid for r in rows] == [True, False, False, False, None, False, True]
    assert [r.repair_success for r in rows] == [True, True, True, False, None, True, True]
    assert [r.repaired_area for r in rows] == [4.0, 2.0, 16.0, None, None, 2.0, 2.0]
    assert rows[0].repaired_geom == given[0] and len(rows[1].repaired_geom) == 2
    # The two halves become the rectangle that they fill.
    assert rows[5].shape_key == rows[6].shape_key and rows[3].shape_key is None

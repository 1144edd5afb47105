"""Scene metadata parsing: cloud and nodata percentages from XML text.

Spark's ``xpath_*`` functions throw on malformed XML and cannot tell a
missing element from an empty one, so the bodies are parsed by the standard
library inside an Arrow-batched function that runs on the executors, one
batch of files at a time.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLOUD_TAG = "CLOUDY_PIXEL_PERCENTAGE"
NODATA_TAG = "NODATA_PIXEL_PERCENTAGE"
# A missing or empty percentage counts as the worst case.
MISSING_PCT = 100.0
# Without words such as nan and inf, which Python takes as numbers too.
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

SCORE_FIELDS = T.StructType(
    [
        T.StructField("cloud_pct", T.DoubleType()),
        T.StructField("nodata_pct", T.DoubleType()),
        T.StructField("readable", T.BooleanType()),
    ]
)


def _number(text: str | None) -> float:
    """A plain decimal number; 100 when the element is missing or empty."""
    if not text:
        return MISSING_PCT
    if not _DECIMAL.fullmatch(text.strip()):
        raise ValueError(text)
    return float(text)


def parse_percentages(body: str | None) -> tuple[float | None, float | None, bool]:
    """(cloud %, nodata %, readable) of one metadata document.

    The first element of each name at any depth below the root is read; a
    missing or empty element gives 100. A document that is not well-formed,
    or a percentage that is not a number, makes the file unreadable.
    """
    if body is None:
        return None, None, False
    try:
        root = ET.fromstring(body)
        cloud = _number(root.findtext(f".//{CLOUD_TAG}"))
        nodata = _number(root.findtext(f".//{NODATA_TAG}"))
    except (ET.ParseError, ValueError, TypeError):
        return None, None, False
    return cloud, nodata, True


@F.pandas_udf(SCORE_FIELDS)
def _parse_batch(bodies: pd.Series) -> pd.DataFrame:
    parsed = [parse_percentages(b) for b in bodies]
    return pd.DataFrame(parsed, columns=["cloud_pct", "nodata_pct", "readable"])


def scene_percentages(body: Column) -> Column:
    """Struct of cloud_pct, nodata_pct and readable for an XML body column."""
    return _parse_batch(body)

"""Spark types shared by the jobs.

Geometries are nested arrays, polygon -> ring -> vertex -> [x, y], with ring 0
the shell of each polygon. Bounding boxes are structs.
"""

from pyspark.sql import types as T

POINT = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOM = T.ArrayType(POLYGON)

BBOX = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

STATS_COLUMNS = [
    "park_name",
    "park_code",
    "date",
    "year",
    "month",
    "mean_ndvi",
    "std_ndvi",
    "min_ndvi",
    "max_ndvi",
    "valid_pixels",
    "source_raster",
]

STATS_SCHEMA = T.StructType(
    [
        T.StructField("park_name", T.StringType()),
        T.StructField("park_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("mean_ndvi", T.DoubleType()),
        T.StructField("std_ndvi", T.DoubleType()),
        T.StructField("min_ndvi", T.DoubleType()),
        T.StructField("max_ndvi", T.DoubleType()),
        T.StructField("valid_pixels", T.LongType()),
        T.StructField("source_raster", T.StringType()),
    ]
)

BANDS = ("B04", "B08")
RED, NIR = BANDS

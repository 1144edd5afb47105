"""Vegetation monitoring on Spark.

The package turns area boundaries, a satellite tile index, scene metadata and
two-band rasters into NDVI statistics, and builds a small star-schema
warehouse with trend, seasonality and anomaly reports on top of them.

Layout:

* ``sources``   readers and writers of the tables the jobs exchange
* ``functions`` column expressions and small per-row helpers (geometry,
                projection, file names, XML)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     jobs that read a folder of tables and run the operators
* ``streaming`` restartable file-stream jobs
"""

__all__ = ["session"]

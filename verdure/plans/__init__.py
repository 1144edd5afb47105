"""Jobs that read a folder of input tables and run the operators on them.

Each job takes ``(spark, root)`` where ``root`` is the folder holding one
Parquet table per name, and returns a DataFrame.
"""

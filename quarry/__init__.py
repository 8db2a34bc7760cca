"""quarry: a table-to-prediction toolkit on Spark.

Operators are plain functions ``op(df, ...) -> DataFrame`` built on Spark SQL
and ``pyspark.ml``; they compose with ``DataFrame.transform``. Jobs in
``quarry.plans`` wire them into whole jobs that read a folder of Parquet
tables.
"""

__version__ = "0.1.0"

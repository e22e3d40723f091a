"""Named queries. Each takes a SparkSession and the directory of the shop's Parquet tables.

Queries never modify their input. Those that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. Each module has a ``*_sql``
counterpart with DuckDB reference queries, and the tests compare the results of the two.
"""

"""Named jobs: each reads a data folder and returns one result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Where the
result can be stated in plain SQL, the module also carries that SQL (DuckDB
dialect, tables registered as views under their names) as a constant named
after what it computes; the tests compare the Spark job with it.
"""

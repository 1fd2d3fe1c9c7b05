"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. The ``sql`` directory
contains reference SQL that defines the expected results of most queries.
"""

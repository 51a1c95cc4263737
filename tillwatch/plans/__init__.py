"""Named queries over a data directory that stores each table as `NAME.parquet`.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a job
write to a new output directory under `spark.checkpoint.dir`. Where a result can be expressed in SQL, a
sibling `*_sql` module provides a DuckDB reference query that the tests compare against.
"""

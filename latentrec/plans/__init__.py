"""End-to-end jobs over a folder of stored tables.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and reads
``<tables_dir>/<name>.parquet``. Where a result can be stated in SQL, the
module holds a DuckDB statement over views named after the tables; the test
suite compares the job with it.
"""

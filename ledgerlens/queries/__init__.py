"""Predefined queries that run the operators and jobs on a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
folder under ``spark.checkpoint.dir``; to update a table incrementally across runs, call the job
in ``plans`` or ``streaming`` with your own path.

Each module has a companion ``<module>_sql`` with DuckDB reference SQL for the queries that SQL can express.
The tests compare the results of the two.
"""

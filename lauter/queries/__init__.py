"""Built-in queries: functions that take ``(spark, data_dir)`` and run a job or report on a directory of tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, and the tests compare their results.
"""

"""Predefined reports and jobs over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to
a new directory under ``spark.checkpoint.dir``; call the job in ``pricemend.plans`` or
``pricemend.streaming`` directly to choose the output path.

Each ``*_SQL`` constant is a DuckDB reference implementation of the function above it and is not
designed to scale. The tests check that both return the same result.
"""

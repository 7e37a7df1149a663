"""Predefined jobs and reports over a folder containing the standard tables.

Each public function takes a SparkSession and that folder, and returns a DataFrame. Any output is
written to a new folder under `spark.checkpoint.dir`. Each module has a matching `*_sql.py` with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

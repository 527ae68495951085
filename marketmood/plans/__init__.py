"""End-to-end jobs over a folder of Parquet tables.

Every public function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame.  Constants ending in ``_SQL`` state the
same result in DuckDB SQL over views named after the tables; the test suite compares both.
"""

"""Named queries. Each takes ``(spark, data_dir)``; ``data_dir`` holds ``<table>.parquet`` inputs.

The ``*_sql`` modules define equivalent DuckDB SQL queries; the tests compare the results.
"""

"""Named queries over a directory of landed tables, each stored as ``<table>.parquet``.

Every query is a function of ``(spark, data_dir)``. Queries that wrap a stateful job run it from an
empty state in a scratch directory and return the persisted output. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, and the tests compare their results.
"""

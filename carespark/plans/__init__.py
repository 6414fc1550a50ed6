"""Runnable jobs: each reads the input tables under a folder and returns a result DataFrame.

Signatures are ``(spark, root, **parameters)`` where ``root`` holds ``<table>.parquet``.
Modules also hold reference SQL (DuckDB dialect, tables as views by name) stating what several
jobs return, used by the test suite as an independent check.
"""

"""End-to-end jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` and reads the tables it needs from
``tables_dir`` with their declared schemas.  Jobs that land side tables
(quarantines, scored rows, text reports) take an optional ``out_dir`` and
otherwise write under the session's shared work folder.

The ``*_SQL`` constants next to some jobs state the same result in SQL over the
raw tables (views named after the tables); the tests run them in DuckDB and
compare.
"""

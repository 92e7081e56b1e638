"""The library's jobs with default settings, each exposed as a function of (spark, data_dir).

`data_dir` contains the input tables defined in `schema.TABLE_SCHEMAS`. Queries write to a new
scratch folder; call the job in `plans` or `streaming` to choose a persistent location. Queries that
can be expressed in SQL are paired with a DuckDB reference query over the same tables for testing.
"""

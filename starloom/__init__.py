"""starloom: raw JSON, CSV and Parquet inputs to checked, query-ready tables on Spark.

Sub-packages:

* ``sources``   - readers for raw tables, JSON trees, CSV lines and snapshots
* ``sinks``     - Parquet, CSV and catalog-table writers
* ``functions`` - native column expressions (time, text, keys, codes, casting)
* ``operators`` - keyed loads, relational helpers and data-quality checks
* ``plans``     - the modelled tables and reports of each domain
* ``streaming`` - incremental loads with Structured Streaming
"""

"""Batch and streaming analytics over police crime reports, station lists, MO code lists
and ZIP-code census and income tables, written as Spark DataFrame jobs.

Sub-packages:

- ``sources``   readers and writers for the source tables (Parquet, CSV, text lines)
- ``functions`` Column -> Column building blocks (date parsing, tokens, distance, money)
- ``operators`` DataFrame -> DataFrame building blocks (ranking, token statistics,
                version merging, graph components, size-checked broadcast)
- ``plans``     the analyses; every job takes ``(spark, data_dir)``
- ``streaming`` Structured Streaming jobs over published report versions
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

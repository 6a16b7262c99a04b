"""rangekit: match a wanted-species list against range catalogues and build one range per species.

The library is a set of plain functions over Spark DataFrames:

* ``rangekit.sources``   – typed readers for the master list, the two catalogues and the
  export-folder listing, plus the CSV and per-species file sinks.
* ``rangekit.functions`` – column expressions: synonym expansion, short names, title case,
  file slugs, geometry measures.
* ``rangekit.operators`` – reusable DataFrame operators: name matching, positional numbering,
  first-record attributes, polygon union, validity audit, simplification.
* ``rangekit.plans``     – the end-to-end jobs, each a function ``(spark, folder) -> DataFrame``.
* ``rangekit.streaming`` – Structured Streaming versions of the secondary-layer jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

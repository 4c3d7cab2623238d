"""quaystone: event-pipeline analytics as composable PySpark jobs.

The package turns raw sale, inventory, flight, product-change and clinical
records into landed fact tables, joined views, reports and data-quality
verdicts.  Every job is a function from DataFrames (or a directory of source
tables) to a DataFrame, so Catalyst plans the whole chain at once.

Subpackages:

* ``functions``  - Column -> Column helpers (time parsing, calendar names,
  URL parts, slugs, safe arithmetic, hashing, distance, change labels).
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, unions,
  pivots, joins, message codecs, quality checks, ranking).
* ``sources`` / ``sinks`` - readers and writers for files, topics and tables.
* ``streaming``  - Structured Streaming jobs: landing, matching, publishing.
* ``plans``      - the end-to-end jobs and reports, each taking a directory
  of source tables.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

"""matchday: football results analytics on Apache Spark.

The package turns raw match and team records into validated matches,
per team-season statistics and per-league summaries, plus data-quality,
incremental and streaming variants of the same jobs. Every job is a
DataFrame plan built from Spark built-in functions, so Catalyst prunes
columns, pushes filters into the scans and picks join strategies at run
time.

Layout:

* ``functions``: column expressions (strict integer parsing, season labels,
  the 32-bit float average, calendar checks).
* ``sources``: readers and writers for the stored tables and for landed
  match/team CSV folders, TSV and JSON-lines results, SQL tables.
* ``operators``: DataFrame-to-DataFrame building blocks.
* ``plans``: runnable jobs over stored tables or folders.
* ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"

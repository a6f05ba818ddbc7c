"""riverbed: batch and streaming jobs for a live-stream and e-commerce data platform, on Spark.

The package is organised the way a data team reads it:

* ``sources``   -- readers and writers at the edges (tables, JSON lines, text files,
  archives, file-backed topics, dimension tables).
* ``functions`` -- column expressions shared by many jobs (number text, tokens, JSON kinds).
* ``operators`` -- DataFrame -> DataFrame building blocks (ranking, gift totals,
  behaviour-log split, change envelopes, rule replay, routing).
* ``plans``     -- the named jobs and reports, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- the continuous forms of the jobs (Structured Streaming).
"""

__version__ = "0.1.0"

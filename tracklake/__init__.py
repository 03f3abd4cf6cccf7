"""tracklake: Spark analytics for software-delivery data.

Projects, tasks, bugs, stories and the people working on them, read from
Parquet (or JDBC) exports of a delivery tracker, turned into health scores,
reports, listings, change application, streaming metrics and MLlib models.

Layout:

* ``sources``   - typed table readers, topic codecs, atomic result-table writes
* ``functions`` - shared column expressions (status words, rounding, severity)
* ``operators`` - domain operators, each ``DataFrame(s) -> DataFrame``
* ``ml``        - feature builders and MLlib training / prediction
* ``streaming`` - Structured Streaming jobs over topic records
* ``plans``     - ready-to-run queries and batch jobs over a folder of tables
"""

__version__ = "0.1.0"

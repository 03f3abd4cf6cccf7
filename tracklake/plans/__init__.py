"""Ready-to-run queries and batch jobs over a folder of the tracker's tables.

Every function here takes ``(spark, base_dir)`` plus optional parameters,
reads the whole tables it needs from ``base_dir`` and returns a DataFrame.
"""

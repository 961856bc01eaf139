"""Ready-to-run jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir, ...)`` with keyword
parameters that have the documented defaults, reads the tables it needs
with explicit schemas, and returns its result as a DataFrame.  Jobs that
also write tables or topic records write them under the session's shared
work folder (``spark.checkpoint.dir``) unless given a target.
"""

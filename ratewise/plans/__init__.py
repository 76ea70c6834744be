"""Jobs over a folder of tables.

Every public function takes ``(spark, tables_dir)`` (plus optional parameters), reads
``book_ratings``, ``book_catalog`` and ``reader_profiles`` from that folder with
declared schemas, and returns a lazy DataFrame.  Jobs that must leave tables behind
write them under the session's shared checkpoint folder (see ``ratewise.settings``).
SQL constants beside a job state the same result for DuckDB over the raw tables and
serve as test oracles.
"""

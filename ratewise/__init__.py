"""ratewise: ratings analytics and matrix-factorisation recommendation on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   read the ratings feed, the book catalogue and reader profiles with
                declared schemas, and split the feed into valid and quarantined rows;
* ``functions`` column expressions (validity rules, label cleaning, keyed digests);
* ``operators`` DataFrame operators: cleaning, profiling, indexing, splits, scoring,
                ranking, matrices and approximate summaries;
* ``plans``     jobs that read a folder of tables and chain the operators;
* ``streaming`` Structured Streaming versions of the feed jobs and the daily upsert.
"""

__version__ = "0.1.0"

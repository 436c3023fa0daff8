"""buzzline: Spark-native analytics and modelling of social-media post engagement.

The package turns a raw, nested dump of posts into model-ready features, trains and
scores regressors and classifiers with Spark ML, and reports metrics, all as
DataFrame-in, DataFrame-out operators that run on a Spark cluster.

Layout:

* ``sources``   - readers and writers: Parquet tables, JSON lines, CSV folders.
* ``functions`` - Column expressions (bins, flags, link cleaning, hashing, text).
* ``operators`` - reusable DataFrame operators (flatten, dedupe, ranking, text, metrics).
* ``plans``     - the jobs: each takes ``(spark, folder)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming ingestion of dump lines as they land.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""lapsewise: customer-retention analytics on Apache Spark.

From a table of marketplace order lines the library builds point-in-time customer
snapshots, labels the customers who stop buying, prepares model features, tunes
and scores churn models with Spark ML, and evaluates scoring runs overall and per
customer segment. Every operator takes and returns Spark DataFrames, so the work
is planned by Catalyst and runs wherever the session runs.

Sub-packages:

* ``sources``   - table and CSV file readers, landed export parsing and a versioned table folder
* ``functions`` - reusable column expressions (null tokens, typed parsing, safe division)
* ``operators`` - snapshot, evaluation, segment, preprocessing, sampling, model and
                  analytics operators
* ``plans``     - jobs of (spark, data_dir): snapshots, backtests, ingest and merge,
                  models, the whole model run and campaign scoring; with DuckDB
                  statements of what many of them return, used by the tests
* ``streaming`` - Structured Streaming versions of ingest and customer state
"""

__all__ = ["session"]

"""paddock: horse-race analytics on Apache Spark.

The package turns saved race pages and result dumps into typed tables, builds
point-in-time form features from each runner's earlier starts, trains and
evaluates models with Spark ML, chooses ranked picks for each race and settles
them against payouts. Every job is a ``DataFrame -> DataFrame`` function (or a
``(spark, table_dir)`` job that reads the stored tables), so Catalyst plans the
whole pipeline and nothing is gathered on the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""Review warehouse on Spark.

Raw business listings, reviews, reviewer profiles and a state lookup go through
bronze (filtered copies), silver (cleaned tables) and gold (a star schema of
dimensions, facts and a category bridge). Dashboard measures, reports, data
checks, graph, sketch and model jobs run on top of the gold tables.

Every step is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can push filters to the scans, prune columns and plan
the joins; the jobs in :mod:`reviewhouse.plans` compose them and write tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""parcelspark: property-sale analytics and price modelling on Apache Spark.

The library loads, types, cleans and profiles residential sale records, reports
sale counts and mean prices along calendar and geographic dimensions, keeps a
current register of sales from added, changed and deleted records, and trains,
evaluates, saves and applies a linear price model.  Every job is a DataFrame,
Spark SQL, MLlib or Structured Streaming plan; the caller owns the session.
"""

__version__ = "0.1.0"

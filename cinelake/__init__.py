"""cinelake: a movie catalog, ratings and recommendation engine built on Spark.

The package turns a raw title dump into movie and genre tables, applies
batches of rating requests, keeps watch history current in batch or as a
stream, checks keys and cascades deletes, serves activity views and computes
recommendations for one user or for every user at once.  Every operator is a
function from DataFrames to DataFrames; ``cinelake.plans.jobs`` wraps them
as jobs that read a folder of Parquet tables.
"""

from cinelake.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]

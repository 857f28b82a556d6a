"""pluvio: developer activity beside the weather at the developers' places, on Spark.

The package reads an event log, stored developer accounts, a geocoder cache, a
weather-service place catalogue and recorded weather responses, all as Parquet
tables, and derives daily activity per place, the weather beside it and the
bookkeeping needed to keep those tables current.  Every operator is a function
of DataFrames that returns a DataFrame; the jobs in :mod:`pluvio.plans.jobs`
materialise them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

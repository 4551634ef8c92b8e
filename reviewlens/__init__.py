"""Review and business analytics on Spark.

Lazy DataFrame operators that roll business reviews up to business profiles,
score quality against popularity, rank categories, build time series and write
dashboard extracts.  Every operator takes and returns a ``DataFrame``; nothing
collects rows to the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

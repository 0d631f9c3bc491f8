"""Market price analytics on Spark.

Loads exchange listings and OHLCV bars from landed payloads into Parquet
tables, keeps them current with batch and streaming loads, resamples bars,
selects liquid trading pairs and ranks them by momentum (slope of log price
times the R² of the fit), with DataFrame operations that run over every pair
at once.
"""

__version__ = "0.1.0"

"""barwise: candlestick (OHLCV) analytics on Spark.

Decode live and historical kline feeds, clean and align bars, compute technical
indicators, labels and statistics, train and score models, reconcile forecasts
with realised closes, and store and serve the results, in batch and streaming.
Every job is a DataFrame plan; the work runs on the cluster.
"""

__version__ = "0.1.0"

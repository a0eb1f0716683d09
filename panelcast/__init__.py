"""panelcast: monthly panel forecasting, forecast tracking and pipeline telemetry on Spark.

Every operator is a function from DataFrames to DataFrames. Series operators take the
key column ``series_id`` and keep each series' work inside one hash partition, so the
whole library scales with the number of series, runs and log lines.
"""

__version__ = "0.1.0"

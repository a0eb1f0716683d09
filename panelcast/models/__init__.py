"""Per-series model fitting: NumPy estimators applied to each series inside Spark tasks."""

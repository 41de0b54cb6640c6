"""txrisk: payment-transaction risk features, models and scoring on Spark.

Every job is a function from DataFrames (or table paths) to DataFrames. Nothing
runs at import time and no function creates its own SparkSession.
"""

from txrisk.schema import DEFAULT_CONFIG, FEATURES, FeatureConfig

__all__ = ["DEFAULT_CONFIG", "FEATURES", "FeatureConfig"]

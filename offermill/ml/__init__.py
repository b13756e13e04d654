"""Feature engineering and boosted regression stages for use in a ``pyspark.ml.Pipeline``."""

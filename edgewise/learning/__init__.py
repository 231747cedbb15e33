"""Decision trees built on ``pyspark.ml``: train/test splitting, training, scoring and evaluation."""

"""Predictive models built on the feature table, with training and inference on Spark."""

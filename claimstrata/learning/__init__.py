"""Predictive and exploratory models, trained with Spark MLlib on the warehouse's tables."""

"""Analytical reports on the claims data. Each report is a function of ``(spark, data_dir)``."""

"""Runnable jobs and reports; each takes a SparkSession and a table folder."""

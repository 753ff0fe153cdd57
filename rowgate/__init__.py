"""rowgate: rule-driven ingestion and data-quality jobs on Apache Spark.

Raw tabular records are checked against rule data (required fields, types,
bounds and messages); valid rows become typed rows of a clean table and the
rest are kept, with their payload and every reason, in a reject table.
"""

__version__ = "0.1.0"

"""Tillbook: a retail sales data warehouse on Spark, from monthly ingestion to reporting."""

__version__ = "0.1.0"

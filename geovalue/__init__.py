"""Spark jobs for bulk property valuation based on nearby sales and points of interest."""

__version__ = "0.1.0"

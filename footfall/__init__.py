"""Footfall: a page-view warehouse and its analytics, on PySpark."""

__version__ = "0.1.0"

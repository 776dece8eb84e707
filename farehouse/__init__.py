"""Taxi trip warehouse and fare-band models on PySpark."""

__version__ = "0.1.0"

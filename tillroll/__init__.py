"""Tillroll: retail sales preparation, reporting and auditing on PySpark."""

__version__ = "0.1.0"

"""Validate, reconcile, gate, publish and report on periodic multi-source loads with PySpark."""

__version__ = "0.2.0"

"""Consolidate, clean and profile daily stock quotations with Spark."""

__version__ = "0.1.0"

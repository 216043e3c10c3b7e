"""Spark jobs for a chess warehouse, tabular learning, agent step logs and keyed event state."""

__version__ = "0.1.0"

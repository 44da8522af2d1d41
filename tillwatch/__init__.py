"""Funnel and fraud analytics for e-commerce events, built on Spark."""

__version__ = "0.1.0"

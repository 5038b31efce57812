"""Collect, unify and analyse auction notices with Apache Spark."""

__version__ = "0.1.0"

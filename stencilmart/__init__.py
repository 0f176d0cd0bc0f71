"""Audience scoring, template rendering and parameterised table jobs on Apache Spark."""

__version__ = "0.1.0"

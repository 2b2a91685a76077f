"""Legislative roll-call data on Spark: loading, validation, views, reports and models."""

__version__ = "0.1.0"

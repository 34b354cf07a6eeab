"""Payment-card fraud screening on Spark, for batch and streaming workloads."""

__version__ = "0.1.0"

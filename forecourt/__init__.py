"""Customer analytics for a dealer network's CRM data, on Apache Spark."""

__version__ = "0.2.0"

"""Event-time analytics for an online shop, on Spark tables and streams."""

__version__ = "0.1.0"

"""Word counts, event-time windows and keyed state for PySpark tables and streams."""

__version__ = "0.1.0"

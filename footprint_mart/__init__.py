"""Turn sales, energy and waste feeds into a validated star schema, and report on it."""

__version__ = "0.2.0"

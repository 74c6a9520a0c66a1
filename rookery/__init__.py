"""Rookery: PySpark analytics for large archives of chess games in PGN format."""

__version__ = "0.1.0"

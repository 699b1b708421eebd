"""A PySpark football lakehouse that builds a star schema and league tables from landing files."""

__version__ = "0.1.0"

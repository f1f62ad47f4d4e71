"""Millrace: PySpark jobs for loading, cleaning, auditing and reporting on retail data."""

__version__ = "0.1.0"

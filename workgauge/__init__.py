"""PySpark jobs that turn published labour statistics into validated tables, models and reports."""

__version__ = "0.1.0"

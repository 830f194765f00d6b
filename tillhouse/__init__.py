"""PySpark reporting, ingestion, audits and table maintenance for a data lake of skewed retail orders."""

__version__ = "0.1.0"

"""Fill missing values, derive features and gate publication on data quality checks with PySpark."""

__version__ = "0.1.0"

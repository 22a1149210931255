"""A Spark data warehouse that ingests branch files and produces daily card fraud reports."""

__version__ = "0.1.0"

"""Co-occurrence and association analysis of text, call logs and tables on Apache Spark."""

__version__ = "0.1.0"

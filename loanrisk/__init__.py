"""Loan portfolio credit risk on Apache Spark: ingestion, reporting, modelling and capital."""

__version__ = "0.1.0"

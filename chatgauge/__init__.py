"""Livestream chat analytics on Spark: ingest, labelling, signals, alerts and classifier training."""

__version__ = "0.1.0"

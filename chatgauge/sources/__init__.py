"""Readers and writers for input tables, topics, CSV corpora and tables persisted by jobs."""

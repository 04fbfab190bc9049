"""Ingestion and cleaning of the collector's tables and feeds."""

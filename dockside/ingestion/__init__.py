"""Ingestion of landing zone files into the raw tables."""

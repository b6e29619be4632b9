"""Ingestion of downloaded CSV exports into typed readings."""

"""Ingestion and compaction of raw API responses and collector files, and data collection reports."""

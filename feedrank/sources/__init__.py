"""Scans of stored tables and ingestion of raw text feeds."""

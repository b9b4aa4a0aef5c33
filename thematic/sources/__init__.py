"""Readers of the landed tables and vendor payloads, and writers of the stored tables."""

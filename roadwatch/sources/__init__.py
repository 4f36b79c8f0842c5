"""Readers for the report table, the raw feed, the registry and the zone table."""

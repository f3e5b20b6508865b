"""Readers for the input tables, the NDJSON landing zone and the suppression list."""

"""Readers for stored tables, landed payloads and the raw layer."""

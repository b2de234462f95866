"""Readers with declared schemas and the source-side operators (file audit,
encoding choice, delimited-text ingest, saved result sets)."""

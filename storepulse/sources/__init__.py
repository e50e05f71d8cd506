"""Readers for the typed event feeds and the raw log files."""

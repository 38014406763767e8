"""Readers and writers for trip files, stored tables, CSV exports and small JSON records."""

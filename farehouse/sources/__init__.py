"""Readers for trip files, zone lookups and the input tables."""

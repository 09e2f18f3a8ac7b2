"""Data tests, quarantines and audits of the trip data."""

"""Reach and frequency reports, exact and approximate."""

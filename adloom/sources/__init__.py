"""Readers and writers for declared tables, the log store, snapshots, delimited files and incremental tables."""

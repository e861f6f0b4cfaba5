"""Structured Streaming versions of the audit, delivery, identity, reach and conversion jobs.

Rows can arrive months late and must still be counted, so no stream uses an event-time watermark.
"""

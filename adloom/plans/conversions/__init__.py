"""Conversion paths and attribution from tracked marketing events."""

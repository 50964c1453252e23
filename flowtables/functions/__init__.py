"""Reusable column expressions (text, time, message codecs)."""

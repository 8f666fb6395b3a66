"""Readers for the delivered extracts."""

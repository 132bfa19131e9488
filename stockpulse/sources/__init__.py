"""Declared schemas and readers for the captured tables."""

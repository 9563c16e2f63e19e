"""Readers for the three delivery formats of incident records."""

"""End-to-end jobs: read the source tables, run operators, write or return results."""

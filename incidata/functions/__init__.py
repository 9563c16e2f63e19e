"""Column expressions: parsing, calendar arithmetic, banding, CSV splitting.

Everything here builds `Column` objects from built-in Spark functions, so it
stays inside whole-stage code generation and never calls into Python.
"""

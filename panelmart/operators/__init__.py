"""Operators: resolution, reshaping, panel windows, quality checks and source profiling."""

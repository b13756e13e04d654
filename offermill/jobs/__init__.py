"""Batch job entry points that take input tables and write their results to an output folder."""

"""Structured Streaming jobs.

Each job consumes one or more logs and maintains its named tables and checkpoint in a single output directory.
When restarted on the same directory, it resumes without losing or duplicating records.
"""

"""Batch jobs.

Each job takes its input paths and one output directory, writes named tables to that directory and returns them
keyed by name. All jobs are safe to rerun after a failure at any point.
"""

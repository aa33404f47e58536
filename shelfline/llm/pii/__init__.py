"""Detect and redact personally identifiable information (PII) with gradient-boosted trees over candidate spans.

``candidates`` generates overlapping spans and extracts their features, ``training`` fits and calibrates the trees on
labelled texts such as those from ``examples``, and ``detection`` applies them. Detection is a single Spark expression
per text, so it needs no shuffle and no Python on the executors.
"""

"""Operators that prepare text corpora for training language models.

This subpackage uses the library's shared helpers; nothing else in the library depends on it.
"""

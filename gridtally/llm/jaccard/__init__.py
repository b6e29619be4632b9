"""Exact Jaccard similarity self-join on word shingles.

``sets`` builds the shingle sets, ``signatures`` generates candidate pairs, and ``overlaps`` verifies them.
"""

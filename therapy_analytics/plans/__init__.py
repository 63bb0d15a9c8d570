"""Whole jobs and query entry points built from the operators."""

"""Batch jobs and reports, grouped by subject area.

In each package the functions take DataFrames or tables, and ``queries`` runs them on a snapshot.
"""

"""Staging views, the daily marketing mart and reports that audit its metrics."""

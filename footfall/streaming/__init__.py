"""Structured Streaming jobs for continuous ingestion and incremental table updates from hits.

Hits can arrive weeks late and must still be counted, so no job uses a watermark.
"""

"""Data sources and sinks: landing folders, warehouse tables, snapshots and scratch space."""

"""Targets: typed tables, guarded appends, constraint checks and versioned snapshots."""

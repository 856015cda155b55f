"""Dumps, snapshots, restore drills and point-in-time recovery."""

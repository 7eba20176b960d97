"""Readers and writers: landed API pages, lead records, typed tables and snapshots."""

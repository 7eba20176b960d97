"""Reusable table operators: keyed merges, temporal logic, lookups and intervals."""

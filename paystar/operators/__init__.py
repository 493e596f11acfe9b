"""Reusable DataFrame operators: loading, integrity, counters, ordering."""

"""Reusable DataFrame operators: dedup, guarded lookups, insert-only merge, checks, sessions."""

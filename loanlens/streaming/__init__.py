"""Incremental upkeep of per-account transaction features."""

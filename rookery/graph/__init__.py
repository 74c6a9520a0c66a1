"""Iterative graph algorithms over player pairings and results.

Games are first aggregated to one row per player pair. Each iteration is a join and an aggregation,
salted for high-degree players. Its result is materialized in the shared directory to truncate lineage.
"""

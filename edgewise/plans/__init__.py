"""Helpers for scalable Spark plans: sizing, skew-safe joins and materialization of intermediate results."""

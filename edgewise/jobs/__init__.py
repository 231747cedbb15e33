"""Batch jobs that transform files or incrementally update stored tables."""

"""Readers and writers: typed tables, raw text formats, quarantine and restartable output directories."""

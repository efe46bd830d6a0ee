"""Incremental table updates and detection of the valuations they affect."""

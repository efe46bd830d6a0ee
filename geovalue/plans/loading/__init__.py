"""Ingest raw text files into typed, keyed warehouse tables."""

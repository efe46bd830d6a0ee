"""Street network processing and map layers for valuations."""

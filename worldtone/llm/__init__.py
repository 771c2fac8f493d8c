"""Preparing web text as training data: archives, deduplication, filters, mixing and sharding."""

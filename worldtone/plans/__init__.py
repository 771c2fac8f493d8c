"""Batch jobs: chains of operators with entry points that take input and output locations."""

"""Structured Streaming versions of the jobs.

Every stream reads files arriving in a folder, keeps its progress in a
checkpoint folder, and writes each micro-batch idempotently (output keyed by
batch id and overwritten on replay), so a stop and restart resumes where it
stopped without losing or doubling records.
"""

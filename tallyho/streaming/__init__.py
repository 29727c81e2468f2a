"""Structured Streaming jobs: continuous ingest, live statistics, de-duplicated landing and batch merges.

Every job keeps its progress in a checkpoint folder, so a restart resumes where it stopped, and writes
each micro-batch under its batch id, so a batch replayed after a failure replaces only its own output.
"""

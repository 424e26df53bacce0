"""Structured Streaming versions of ingest, merge, audit, slot counts, dedup and hourly revenue.

Every stream keeps its progress (and any join, dedup or aggregation state) in a checkpoint
location on shared storage, and writes through sinks that commit each micro-batch exactly once,
so a stopped stream restarts where it left off without losing or repeating rows.
"""

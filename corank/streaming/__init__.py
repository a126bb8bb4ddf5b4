"""Structured Streaming versions of the jobs.

``corpus`` (ingest and word counts) and ``adjacency`` (page table and rank
refresh), over the exactly-once per-batch tables of ``sinks``.
"""

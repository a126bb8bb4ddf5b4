"""Readers for the input tables and text formats, and writers for the text outputs."""

"""Readers for result tables and uploaded result files."""

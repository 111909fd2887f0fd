"""Readers for tables and landed files, and output locations for jobs."""

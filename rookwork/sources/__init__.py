"""Readers for landed tables and raw files, and writers for job output."""

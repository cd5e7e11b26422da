"""Readers for raw input formats and stores for job output."""

"""Batch jobs that chain operators, write the results and are safe to rerun."""

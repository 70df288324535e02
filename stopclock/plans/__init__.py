"""Batch jobs that chain the library's transformations, write the results, and are safe to rerun."""

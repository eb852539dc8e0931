"""Batch jobs that read input, apply operators and persist the output."""

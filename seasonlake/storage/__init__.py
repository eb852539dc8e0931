"""Shared storage utilities: scratch space and atomic multi-table commits."""

"""Readers and writers for raw input: responses, tag lists, snapshots, ledgers and archives."""

"""Models fitted on the catalog with MLlib."""

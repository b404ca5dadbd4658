"""Reports and pipelines as compositions of DataFrame operations."""

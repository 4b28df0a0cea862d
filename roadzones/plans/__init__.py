"""Batch jobs for importing extracts, running the analysis and publishing the map."""

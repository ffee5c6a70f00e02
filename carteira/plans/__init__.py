"""Pipelines composed from the operators: ingest pages, refine the history."""

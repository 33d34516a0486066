"""Batch jobs for the monthly pipeline: ingest, load and transform."""

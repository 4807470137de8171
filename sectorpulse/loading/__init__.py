"""Idempotent batch jobs that ingest, transform and export warehouse data."""

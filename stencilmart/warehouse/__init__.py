"""Ingest, organise and profile the marketplace's activity logs."""

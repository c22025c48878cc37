"""Composed jobs: cleaning, ingestion, result-page extraction and incremental runs."""

"""Structured Streaming jobs: upserts of export rows, per-year summary, landed-file ingestion."""

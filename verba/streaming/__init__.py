"""Streaming jobs: incremental audits, ingestion and scoring with checkpointed progress."""

"""Continuous and incremental ingestion of landed files, with checkpointed progress."""

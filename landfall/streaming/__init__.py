"""Incremental versions of the log jobs, on Structured Streaming with checkpointed progress."""

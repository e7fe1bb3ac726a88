"""Streaming forms of the jobs: checkpointed, restartable Structured Streaming queries."""

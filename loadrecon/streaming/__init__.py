"""Structured Streaming jobs: the delivery outbox watcher and continuous reconciliation."""

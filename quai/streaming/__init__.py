"""Structured Streaming jobs: each keeps its progress in a checkpoint and
writes every micro-batch idempotently, keyed by the batch id."""

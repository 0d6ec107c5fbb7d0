"""Structured Streaming jobs. Each is checkpointed and writes every micro-batch exactly once."""

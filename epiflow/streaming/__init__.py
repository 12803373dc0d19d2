"""Streaming jobs over arriving report files, with checkpointed, idempotent keyed tables."""

"""Structured Streaming jobs that accept any streaming DataFrame and resume from checkpoints."""

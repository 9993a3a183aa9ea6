"""Structured Streaming jobs that commit their output once per batch and resume from checkpoints."""

"""Structured Streaming jobs: each keeps its progress and state in a checkpoint
below its output folder and writes an idempotent change log per micro-batch."""

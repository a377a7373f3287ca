"""Structured Streaming jobs. Each job stores its checkpoints and output under a single directory."""

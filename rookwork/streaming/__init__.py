"""Structured Streaming jobs. Each checkpoints under its `location` and resumes from there on restart."""

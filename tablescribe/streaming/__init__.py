"""Structured Streaming jobs. Each saves its progress to a checkpoint directory and resumes from it."""

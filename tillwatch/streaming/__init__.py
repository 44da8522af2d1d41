"""Structured Streaming jobs. Each resumes from its checkpoint and accepts arbitrarily late events."""

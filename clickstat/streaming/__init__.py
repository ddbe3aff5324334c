"""Structured Streaming forms of the jobs: same operators, watermarked inputs, append output."""

"""Structured Streaming: feed sources and micro-batch jobs."""

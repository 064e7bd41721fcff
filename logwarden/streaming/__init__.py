"""Structured Streaming: the six-table security lake job and its per-table queries."""

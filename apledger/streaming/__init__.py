"""Structured Streaming: incremental feed staging and continuously maintained results."""

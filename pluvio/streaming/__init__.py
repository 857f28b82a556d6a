"""Incremental operation: file intake, daily place counts and the weather sink as Structured Streaming queries."""

"""The continuous scan job on Structured Streaming."""

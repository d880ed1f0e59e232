"""The live campaign feed as Structured Streaming queries."""

"""Structured Streaming building blocks: first/latest value aggregations, table-backed state, sinks and job runners."""

"""Structured Streaming jobs for continuously arriving facts and workbooks."""

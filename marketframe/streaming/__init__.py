"""Run incremental jobs on files as they land, with Structured Streaming."""

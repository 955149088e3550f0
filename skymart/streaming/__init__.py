"""Incremental maintenance of the pipeline with Structured Streaming."""

"""Incremental versions of the jobs with Structured Streaming: counts and workbook import."""

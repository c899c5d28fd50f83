"""Structured Streaming jobs over the task log and the crawl output."""

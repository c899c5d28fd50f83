"""Readers and writers: the crawl tables, their delimited text layouts and the work lists."""

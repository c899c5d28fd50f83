"""End-to-end jobs: read the crawl tables, run operators, write outputs, return results."""

"""threadscope: message-board crawl planning and forum analytics as Spark jobs.

Subpackages:

* ``sources``   - readers and writers for the crawl tables and their text layouts
* ``functions`` - column expressions: post-time parsing, tokenizers, HTML field extraction
* ``operators`` - table-level jobs (DataFrame in, DataFrame out)
* ``plans``     - end-to-end jobs that chain operators and write their outputs
* ``streaming`` - Structured Streaming jobs over the task log and crawl output
"""

__version__ = "0.1.0"

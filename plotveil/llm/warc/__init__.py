"""Read and write WARC 1.1 archives of pages, with byte-identical output across runs.

`records` implements the record format, `files` the per-task file I/O, and `archive` the Spark jobs.
"""

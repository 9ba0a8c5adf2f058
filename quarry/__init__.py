"""quarry: batch and streaming analytics over raw exports, crawled pages, API
responses, traces and text, written as Spark DataFrame jobs.

Subpackages:
  sources    reading tables and files, HTML element extraction, sinks
  functions  Column expressions (lenient casts, tokenisers, scraped numbers)
  operators  DataFrame operators (profiling, word counts, keyed merges, models)
  plans      the end-to-end jobs, one function of (spark, table_root) each
  streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""linkrank: link-graph ranking and link-dump analytics as Spark DataFrame jobs.

The package turns raw N-Triples link-dump lines into a deduplicated link graph,
ranks pages with the fixed-round ranking rule of the classic link-ranking
benchmark jobs, writes and re-reads rank text files, and reports on benchmark
timing logs. Every operator is a function from DataFrames to a DataFrame built
from Spark built-ins, so Catalyst plans, prunes and pushes down the work.

Layout:

* ``functions`` - column expressions (tokenising, rank-line parsing, quoting).
* ``sources``   - readers, text sinks and small table helpers.
* ``operators`` - DataFrame -> DataFrame building blocks (graph, ranking, ...).
* ``plans``     - whole jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs over the live feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

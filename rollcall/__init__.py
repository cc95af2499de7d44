"""rollcall: attendance analytics on Spark.

Turns overlapping monthly wide-format attendance exports into one tidy
member-by-session table per team, keeps the oldest version of every record,
normalises and categorises session names, loads new exports incrementally
(batch or Structured Streaming) and serves session summaries, trends and
year-over-year comparisons.  Every operator takes and returns DataFrames.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

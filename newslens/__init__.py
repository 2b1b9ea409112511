"""newslens: Spark jobs that measure how news media cover world events.

The library reads a global event feed (one table of events, one of the news
reports that mention them), cleans both, and computes activity, coverage and
attention by time, country, event type and outlet, with rankings,
distributions, outliers and correlations. Every operator is a function from
DataFrames to a DataFrame built from Spark built-ins, so Catalyst plans the
whole job and the work scales with the cluster.

Subpackages:
    sources    reading tables, raw feed files and landed feed lines; writing reports
    functions  column expressions: date parsing, code lookups, statistics helpers
    operators  the analyses, grouped by theme
    plans      named jobs over a folder of tables, and the batch report suite
    streaming  incremental versions of the ingest and counting jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

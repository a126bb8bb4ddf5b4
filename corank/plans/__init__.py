"""The jobs, one function per query over a folder of input tables.

``common_words`` (two-corpus comparisons and their outputs), ``pagerank``
(fixed-step ranking, its stages, history and fixed point), ``ingest``
(clean tables, tokens, parsed text outputs), ``profiles`` (degree tables and
corpus totals), ``sketches`` (approximate statistics), ``resume`` (stopped
rank runs), ``upsert`` (incremental count merge) and ``files`` (the two jobs
over plain text files). ``sql/`` holds DuckDB reference SQL for the queries
with an exact result.
"""

"""corank: batch text and link-graph analytics on Spark DataFrames.

Two workloads, each a set of composable ``DataFrame -> DataFrame`` steps:

* comparing the words of two text corpora - tokenizing, removing stopwords
  and ranking the words they share by the smaller of their two counts;
* ranking the pages of a directed link graph with a fixed number of
  damped rank steps (ranks start at 1, dangling rank leaves the graph,
  and N counts only declared pages).

Readers and writers for the tab-separated text formats of both workloads
live in ``corank.sources``; streaming versions in ``corank.streaming``.
"""

__version__ = "0.1.0"

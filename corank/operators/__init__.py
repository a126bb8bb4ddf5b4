"""DataFrame operators.

``words`` (tokens, stopwords, common words), ``graph`` (the PageRank rule
and engine) and ``ordering`` (numbered rankings).
"""

"""Column expressions that split lines into tokens and fields.

Two splitting rules are used throughout the library:

* Corpus text is split into *tokens* at runs of space, tab, line feed,
  carriage return and form feed. Every other character, vertical tab and
  no-break space included, belongs to a token, so tokens are never empty.
* Adjacency and rank-state lines are split into *fields* at runs of space,
  tab, line feed, carriage return, vertical tab and form feed. No-break space
  is an ordinary character there too.

Both are plain Java regular expressions evaluated by Spark's
``regexp_extract_all``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens of corpus text: space, tab, LF, CR, form feed.
TOKEN_DELIMITERS = " \t\n\r\f"
# Characters that separate fields of graph lines: the token delimiters plus vertical tab.
FIELD_SEPARATORS = " \t\n\r\x0b\f"

# Java regular expressions for the two rules (backslash escapes are read by Java).
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
FIELD_PATTERN = "[^ \\t\\n\\r\\x0B\\f]+"
LEADING_SEPARATOR_PATTERN = "^[ \\t\\n\\r\\x0B\\f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null for null text."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of tokens of ``text``; 0 for null text."""
    return F.coalesce(F.array_size(tokens(text)), F.lit(0)).cast("long")


def fields(line: Column | str) -> Column:
    """Array of the fields of a graph line in order; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(FIELD_PATTERN), 0)


def starts_with_separator(line: Column | str) -> Column:
    """True when the line begins with a field separator."""
    return _col(line).rlike(LEADING_SEPARATOR_PATTERN)


def tail(arr: Column | str, start: int) -> Column:
    """Elements of ``arr`` from 1-based position ``start`` on; empty when shorter."""
    a = _col(arr)
    return F.slice(a, start, F.greatest(F.size(a) - (start - 1), F.lit(0)))

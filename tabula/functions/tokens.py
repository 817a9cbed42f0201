"""The tokenizer: a token is a maximal run of characters other than the five separators.

The separators are space, tab, line feed, carriage return and form feed - the set a
whitespace-splitting string tokenizer uses by default. Vertical tab and no-break space are not
separators. Case, punctuation and Unicode form are kept as they are, so ``Word``, ``word`` and
``word,`` are three different tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters: anything except space, tab, LF, CR and form feed (Java regex syntax).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for blank text, NULL for NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)

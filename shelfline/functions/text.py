"""Tokenization shared by all word count jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

# Matches a run of ASCII letters, digits and underscores, or an empty token before leading separators or in empty text.
_WORD_PATTERN = r"\w+|\A(?=\W++\w|\z)"


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words, preserving their order.

    Accented and other non-ASCII characters act as separators. Text that is empty, or has a separator before its
    first word, also yields one empty token. Text containing only separators yields no tokens.
    """
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)

"""Unicode-aware whitespace normalization, line splitting and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes. Whitespace is Unicode White_Space plus the four information separators.
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_LINE_BREAK = r"\n\x0b\f\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}"
_LETTER = r"\p{L}\p{M}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s)[^{_SPACE}](?:.*[^{_SPACE}])?", 0)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(f"[^{_SPACE}]")


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    pattern = f"[{_SPACE}](?:[{_SPACE}]++|(?<! ))"
    return F.trim(F.regexp_replace(text, pattern, " "))


def filled_lines(text: Column) -> Column:
    """Return the non-blank lines of ``text``, stripped of surrounding whitespace."""
    line_pattern = f"[^{_SPACE}](?:[^{_LINE_BREAK}]*[^{_SPACE}])?"
    return F.regexp_extract_all(text, F.lit(line_pattern), 0)


def second_field(text: Column, separator: str) -> Column:
    """Return the second ``separator``-delimited field, or ``''`` if there is no separator."""
    # Several times faster than ``split_part``, which compiles a pattern for every row.
    first_two_fields = F.substring_index(F.concat(text, F.lit(separator)), separator, 2)
    return F.substring_index(first_two_fields, separator, -1)


def split_words(text: Column) -> Column:
    """Tokenize ``text`` into maximal runs of letters and marks. Lowercase them to get words."""
    return F.regexp_extract_all(text, F.lit(f"[{_LETTER}]+"), 0)


def split_words_and_separators(text: Column) -> Column:
    """Tokenize ``text`` like :func:`split_words`, but also keep the separators as tokens."""
    return F.regexp_extract_all(text, F.lit(f"[{_LETTER}]+|[^{_LETTER}]+"), 0)


def comparison_key(text: Column) -> Column:
    """Lowercase ``text`` and keep only letters, marks and digits. Return null if none remain."""
    return F.nullif(
        F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+", ""), F.lit("")
    )

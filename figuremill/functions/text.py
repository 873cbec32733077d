"""Line splitting, label and value normalisation, and n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes for line terminators in extracted PDF text and for Unicode whitespace. Java
# matches single characters several times faster than ranges.
_LINE_TERMINATORS = r"\n\x0b\f\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}"
WHITE_SPACE = r"\p{IsWhite_Space}"

_NON_WHITESPACE = rf"[^{WHITE_SPACE}\x1c\x1d\x1e]"
_STRIPPED_LINE = f"{_NON_WHITESPACE}(?:[^{_LINE_TERMINATORS}]*{_NON_WHITESPACE})?"


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def clean_lines(text: Column | str) -> Column:
    """Split ``text`` into trimmed, non-empty lines in a single pass."""
    return find_all(text, _STRIPPED_LINE)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace in ``text`` with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def normalise_label(label: Column | str) -> Column:
    """Normalise a label for comparison by lowercasing it and collapsing whitespace."""
    return F.lower(collapse_whitespace(label))


def normalise_value(value: Column | str) -> Column:
    """Normalise a formatted value for comparison: trim it and remove spaces, preserving case and symbols."""
    stripped = F.regexp_extract(
        value, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0
    )
    return F.replace(stripped, F.lit(" "))


def word_ngrams(text: Column | str) -> Column:
    """Return the distinct lowercase word unigrams, bigrams and currency symbols in ``text``."""
    normalised = normalise_label(text)
    unigrams = find_all(normalised, r"\p{L}*+\p{Sc}|\p{L}++")
    bigrams = find_all(normalised, r"(?<!\p{L})(?=(\p{L}++ \p{L}++))", 1)
    return F.array_union(unigrams, bigrams)


def char_ngrams(text: Column | str) -> Column:
    """Return the distinct character 3-grams and 5-grams, which are robust to typos and extra words."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_union(
        find_all(padded, "(?=(.{3}))", 1), find_all(padded, "(?=(.{5}))", 1)
    )

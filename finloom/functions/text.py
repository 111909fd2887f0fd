"""String helpers for matching, cleaning and splitting text into words, terms, lines and sections."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from finloom.functions.columns import string_array

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
TERM = r"[\p{L}\p{N}]+"
# A call transcript citation with speaker and timestamp, such as [CFO, 00:12:34].
CITATION = r"\[[A-Za-z ]+, [0-9]{2}:[0-9]{2}:[0-9]{2}\]"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters from ``text``. For a few characters, this is faster than a regex."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lines(text: Column) -> Column:
    """Split ``text`` on line feeds."""
    return split(text, "\n")


def split_sentences(text: Column) -> Column:
    """Split ``text`` on whitespace that follows a period, question mark or exclamation mark."""
    return split(text, r"(?<=[.!?])\s+")


def words(text: Column) -> Column:
    """Tokenize ``text`` on ASCII whitespace, preserving case and punctuation."""
    return find_all(text, r"\S+")


def word_count(text: Column) -> Column:
    """Count the ``words`` in ``text``."""
    return regexp_count(text, lit(r"\S+"))


def terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase Unicode alphanumeric terms. Null input returns an empty array."""
    return transform(find_all(null_to_empty(text), TERM), lambda token: lower(token))


def total_term_count(text: Column) -> Column:
    """Count the ``terms`` in ``text``, including duplicates."""
    return regexp_count(null_to_empty(text), lit(TERM))


def term_set(text: Column) -> Column:
    """Return the distinct ``terms`` in ``text``."""
    return array_distinct(terms(text))


def contains_any(tokens: Column, search_terms: tuple[str, ...]) -> Column:
    """Check whether the ``tokens`` array contains any of ``search_terms``."""
    return arrays_overlap(tokens, string_array(search_terms))


def term_hashes(text: Column) -> Column:
    """Return the ``terms`` as 64-bit hashes, which sort, compare and join several times faster than strings."""
    return transform(
        find_all(null_to_empty(text), TERM), lambda token: xxhash64(lower(token))
    )


def split_sections(text: Column) -> Column:
    """Split ``text`` on ``## `` headings into ``(name, body)`` structs. The preamble has a null name."""

    def parse_section(part: Column, index: Column) -> Column:
        name = when(index > 0, strip(substring_index(part, "\n", 1)))
        return struct(
            name.alias("name"),
            null_to_empty(get(split(part, "\n", 2), 1)).alias("body"),
        )

    return transform(split(concat(lit("\n"), text), "\n## "), parse_section)


def figures(line: Column) -> Column:
    """Extract the numbers in ``line`` as strings without commas, ignoring citations."""
    numbers = find_all(regexp_replace(line, CITATION, " "), r"[0-9]++(?:[.,][0-9]++)*+")
    return transform(numbers, lambda number: remove_chars(number, ","))


def normalize_spelling(text: Column) -> Column:
    """Normalize ``text`` for comparison by keeping only ASCII letters and digits and lowercasing them."""
    return lower(regexp_replace(text, r"\P{Alnum}", ""))


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory path, or an empty string if ``path`` has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)

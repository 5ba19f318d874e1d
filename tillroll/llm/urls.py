"""Column expressions for URL parsing and lexical feature extraction."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    greatest,
    ifnull,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    try_divide,
    zeroifnull,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only.

    Like the other components, it is empty if the URL is null or has no ``://``.
    """
    return translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def section(url: Column | str) -> Column:
    """Extract the first directory of the path, or an empty string for a top-level page."""
    return regexp_extract(path(url), "^/([^/]*)/", 1)


def extract_suffixes(url: Column | str) -> dict[str, Column]:
    """Extract the top-level domain and the file extension, either of which can be empty."""
    return {
        "domain_suffix": substring_index(substring_index(host(url), ".", -1), ":", 1),
        "file_suffix": lower(regexp_extract(path(url), r"\.(\w{1,8})\z", 1)),
    }


def extract_lexical_features(url: Column | str) -> dict[str, Column]:
    """Return a URL's length, depth, character, entropy and parameter features, all non-null."""
    full_url = ifnull(url, lit(""))
    query = _extract_part(url, 3)
    return {
        "length": length(full_url),
        "host_length": length(host(url)),
        "path_length": length(path(url)),
        "query_length": length(query),
        "host_depth": _count_matches(host(url), "[^.]+"),
        "path_depth": _count_matches(path(url), "[^/]+"),
        "n_parameters": _count_matches(query, "[^&;]+"),
        "host_hyphens": _count_matches(host(url), "-"),
        "n_escapes": _count_matches(full_url, "[%@]"),
        "digit_ratio": _digit_ratio(full_url),
        "host_digit_ratio": _digit_ratio(host(url)),
        "entropy": _entropy(full_url),
        "host_entropy": _entropy(host(url)),
    }


def _extract_part(url: Column | str, group: int) -> Column:
    return ifnull(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, char: Column) -> Column:
            probability = 1 - try_divide(length(replace(value, char)), length(value))
            return acc - zeroifnull(probability * log2(probability))

        return aggregate(array_distinct(split(value, "")), lit(0.0), add_term)

    # Bind the text to a lambda argument so it is evaluated once rather than once per character.
    return transform(array(text), compute_entropy)[0]

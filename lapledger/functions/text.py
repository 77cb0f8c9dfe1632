"""Expressions for building and comparing names. Only U+0020 is treated as whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

COMPARISON_MODES = ("exact", "default", "ignore_accents")


def name_key(name: Column | str) -> Column:
    """Return a match key that ignores case and trailing spaces but preserves accents."""
    return F.lower(F.rtrim(name))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Join forename and surname with a space. Nulls are treated as empty and the space is kept."""
    return F.concat_ws("", forename, F.lit(" "), surname)


def like_any(name: Column | str, patterns: Sequence[str]) -> Column:
    """Check whether a name matches any LIKE pattern, ignoring case and trailing spaces."""
    key = name_key(name)
    return reduce(
        or_, (key.like(pattern.lower()) for pattern in patterns), F.lit(False)
    )


def replace_text(text: str, old: str, new: str) -> Column:
    """Replace all occurrences of a literal substring, ignoring case."""
    collated = F.collate(text, "UTF8_LCASE")
    return F.replace(collated, F.lit(old), F.lit(new)).cast(StringType())


def normalise_spaces(name: Column | str) -> Column:
    """Collapse repeated spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(name, " {2,}", " "))


def strip_accents(name: Column | str) -> Column:
    """Strip accents by applying NFD normalisation and removing nonspacing marks."""

    # Spark has no built-in Unicode decomposition. The UDF is nested so that it is pickled by
    # value, which means executors need Arrow but not this package.
    @F.arrow_udf("string")
    def normalise_nfd(text: pa.Array) -> pa.Array:
        return pc.utf8_normalize(text, form="NFD")

    return F.regexp_replace(normalise_nfd(name), r"\p{Mn}", "")


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, strip its accents and normalise its spaces."""
    return normalise_spaces(strip_accents(F.lower(name)))


def comparison_key(name: Column | str, mode: str) -> Column:
    """Return the join and grouping key for a name under one of the ``COMPARISON_MODES``.

    'default' ignores case and trailing spaces, 'ignore_accents' also ignores accents, and 'exact'
    uses the name unchanged. Spark's accent-insensitive collations are avoided because they also
    treat distinct letters as equal, such as o and slashed o (U+00F8).
    """
    if mode not in COMPARISON_MODES:
        raise ValueError(f"Names are compared as one of {', '.join(COMPARISON_MODES)}")
    if mode == "exact":
        return F.col(name) if isinstance(name, str) else name
    return name_key(strip_accents(name) if mode == "ignore_accents" else name)


def sort_words(name: Column | str) -> Column:
    """Sort the words of a normalised name so that names match regardless of word order."""
    return F.array_join(F.sort_array(F.split(name, " ")), " ")


def trigrams(name: Column | str) -> Column:
    """Return the distinct character trigrams of a name padded with one space on each side."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1))

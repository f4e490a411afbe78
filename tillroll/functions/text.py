"""Normalization and value mapping for free-text columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

# All Unicode whitespace characters. By default, Spark's trim removes only the ASCII space.
_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def strip_text(text: ColumnOrName, null_as: str | None = None) -> Column:
    """Trim leading and trailing Unicode whitespace, replacing null with ``null_as``."""
    stripped = F.btrim(text, F.lit(_WHITE_SPACE))
    return stripped if null_as is None else F.coalesce(stripped, F.lit(null_as))


def lower_text(text: ColumnOrName, null_as: str | None = None) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip_text(text, null_as))


def title_text(text: ColumnOrName, null_as: str | None = None) -> Column:
    """Trim the text and title-case each run of letters: ``t-shirt`` becomes ``T-Shirt``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before letters that follow
    a digit or symbol, with or without spaces in between. Text with only ASCII letters and spaces skips this step.
    """
    spaced = F.regexp_replace(
        strip_text(text, null_as), r"([^\p{L} ] *)(?=\p{L})", "$1 "
    )
    title_cased = F.regexp_replace(F.initcap(spaced), r"([^\p{L} ] *) (?=\p{L})", "$1")
    return F.when(
        F.rlike(text, F.lit(r"^[A-Za-z ]*+\z")), F.initcap(F.trim(text))
    ).otherwise(title_cased)


def equals_normalized(text: ColumnOrName, target: str) -> Column:
    """Check whether the trimmed, lowercased text equals the lowercase ``target``. Return false for null.

    Two cheap checks short-circuit for most values, which avoids trimming them.
    """
    lowered, target = F.lower(text), F.lit(target)
    return F.equal_null(lowered, target) | (
        F.contains(lowered, target) & F.equal_null(strip_text(lowered), target)
    )


def map_values(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``; unmapped values pass through."""
    if not mapping:
        return as_column(value)
    lookup = F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair])
    return F.coalesce(F.try_element_at(lookup, value), value)


def map_keywords(text: ColumnOrName, rules: Sequence[tuple[str, str | int]]) -> Column:
    """Return the label of the first (keyword, label) rule with a case-insensitive substring match, or null.

    All keywords are evaluated because Spark would lowercase the text again in each branch of a CASE WHEN chain.
    """
    if not rules:
        return F.lit(None)
    lowered = F.lower(text)
    matches = [
        F.when(F.contains(lowered, F.lit(keyword.lower())), index)
        for index, (keyword, _) in enumerate(rules)
    ]
    return F.get(
        F.lit([label for _, label in rules]), F.least(*matches, F.lit(len(rules)))
    )

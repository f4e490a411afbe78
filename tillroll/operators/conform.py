"""Conform a table with arbitrary headers and types to a target schema."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.functions import quoted
from tillroll.functions.numbers import nan_to_null, normalize_key, text_to_number

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MAX_WHOLE_WORD_KEYWORD_LENGTH = 4


@dataclass(frozen=True)
class ColumnSpec:
    """A column of the target schema. A header matches an entry of ``keywords`` if it contains all of its words."""

    name: str
    kind: str
    keywords: tuple[str, ...] = ()
    required: bool = False


def contains_keyword(header: str, keyword: str) -> bool:
    """Return whether the header contains the keyword.

    Short keywords must match a whole word, so ``city`` does not match ``capacity``.
    """
    if len(keyword) > _MAX_WHOLE_WORD_KEYWORD_LENGTH:
        return keyword in header.lower()
    return keyword in (word.lower() for word in _WORD_PATTERN.findall(header))


def match_columns(
    headers: Sequence[str],
    roles: Sequence[ColumnSpec],
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each target column to a source header: by override, then by name, then by the first keyword match.

    Each header is matched at most once, and unmatched target columns are omitted.
    """
    mapping = dict(overrides or {})
    for matcher in (_matches_name, _matches_normalized_name, _matches_keywords):
        for role in roles:
            if role.name not in mapping:
                if candidates := [
                    header
                    for header in headers
                    if header not in mapping.values() and matcher(header, role)
                ]:
                    mapping[role.name] = candidates[0]
    return mapping


def resolve_columns(
    headers: Sequence[str],
    roles: Sequence[ColumnSpec],
    overrides: Mapping[str, str] | None = None,
    table: str = "table",
) -> dict[str, str]:
    """Like ``match_columns``, but raise if a required column is missing or an override names an unknown header."""
    if unknown := sorted(set((overrides or {}).values()) - set(headers)):
        raise InputError(f"{table} has no column {', '.join(unknown)}")
    mapping = match_columns(headers, roles, overrides)
    if missing := [
        role.name for role in roles if role.required and role.name not in mapping
    ]:
        raise InputError(
            f"{table} lacks the required column {', '.join(missing)}; it has {', '.join(headers)}"
        )
    return mapping


def conform_columns(
    df: DataFrame,
    roles: Sequence[ColumnSpec],
    overrides: Mapping[str, str] | None = None,
    table: str = "table",
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Rename and cast columns to the target schema, then append ``keep``. Missing optional columns are null."""
    dtypes = dict(df.dtypes)
    mapping = resolve_columns(list(dtypes), roles, overrides, table)
    headers = [mapping.get(role.name) for role in roles]
    return df.select(
        *[
            _cast_column(role, header, dtypes.get(header))
            for role, header in zip(roles, headers)
        ],
        *keep,
    )


def _matches_name(header: str, role: ColumnSpec) -> bool:
    return header == role.name


def _matches_normalized_name(header: str, role: ColumnSpec) -> bool:
    return re.sub(r"[\W_]", "", header.lower()) == role.name.replace("_", "")


def _matches_keywords(header: str, role: ColumnSpec) -> bool:
    return any(
        all(contains_keyword(header, word) for word in words.split())
        for words in role.keywords
    )


@cache
def _cast_column(role: ColumnSpec, header: str | None, kind: str | None) -> Column:
    value = F.lit(None) if header is None else F.col(quoted(header))
    if kind in ("double", "float"):
        value = normalize_key(value) if role.kind == "string" else nan_to_null(value)
    elif kind == "string" and role.kind == "double":
        value = text_to_number(value)
    elif kind and kind.startswith("decimal") and role.kind == "string":
        value = F.regexp_replace(value.cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")
    return value.cast(role.kind).alias(role.name)

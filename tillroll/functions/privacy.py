"""Pseudonymization of contact details and fingerprinting of raw rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, quoted
from tillroll.functions.text import lower_text

# The placeholder hashed for a null email, and the mask that replaces a phone number's leading digits.
MISSING_EMAIL = "<null>"
PHONE_MASK = "XXXXXX"
PHONE_DIGITS_SHOWN = 4


def hash_email(email: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the trimmed, lowercased email address.

    The hash is unsalted, so it is stable across feeds and runs. This is only pseudonymization: anyone who
    knows an address can find its rows.
    """
    return F.sha2(lower_text(email, MISSING_EMAIL), 256)


def mask_phone(phone: ColumnOrName) -> Column:
    """Mask all but the last four digits. Numbers with four digits or fewer are fully masked."""
    digits = F.regexp_replace(phone, r"\P{Nd}+", "")
    n_visible = F.when(
        F.length(digits) > PHONE_DIGITS_SHOWN, PHONE_DIGITS_SHOWN
    ).otherwise(0)
    return F.concat_ws(
        "", F.lit(PHONE_MASK), F.substring(digits, -PHONE_DIGITS_SHOWN, n_visible)
    )


def row_fingerprint(column_types: Mapping[str, str]) -> Column:
    """Return a 32-byte SHA-256 digest for comparing rows without storing their values.

    ``column_types`` maps the columns to compare to their types, string or double. Strings are hashed after a header
    with their lengths and the numeric values, which disambiguates nulls, empty strings and field boundaries.
    Adding 0 to a number normalizes -0.0 to 0.0.
    """
    string_cols = [
        quoted(name) for name, dtype in column_types.items() if dtype == "string"
    ]
    numeric_exprs = [
        f"{quoted(name)} + 0D"
        for name, dtype in column_types.items()
        if dtype != "string"
    ]
    header = f"string(struct({', '.join([*[f'octet_length({col})' for col in string_cols], *numeric_exprs])}))"
    return F.expr(
        f"unhex(sha2(concat_ws('', {', '.join([header, *string_cols])}), 256))"
    )

"""Column expressions for extracting a web page's visible text, declared language and host."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, non-content elements, tags and character references. Unclosed markup matches to the end of input.
_NON_TEXT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|[^>]*+(?:>|\z))|&#?\w{1,10}+;"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def extract_visible_text(html: Column | str) -> Column:
    """Return the visible text, excluding navigation and footers."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the lowercase primary language subtag of the ``html`` element, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))

"""HTML text and language tag extraction for language identification. No regex backtracks over the whole page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, regexp_replace

# Matches a script, style or boilerplate element, provided it closes before another element with the same tag opens.
_BOILERPLATE_PATTERN = r"<(script|style|nav|aside|footer)(?=[\s>])[^<>]*+(?<!/)>(?:[^<]++|<(?!/?\1[\s>]))*+</\1\s*>"
# Matches comments, the elements above, any other tag, and character references.
_NON_CONTENT_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|{_BOILERPLATE_PATTERN}|<[^<>]*+>|&#?\w{{1,32}}+;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][\w-]*)"""
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z][\w-]*)"""


def extract_visible_text(html: Column | str) -> Column:
    """Extract the visible text, dropping boilerplate such as menus and footers unless unclosed. Nulls are preserved."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the `<html>` element's `lang`, falling back to a Content-Language `<meta>` tag, or null if neither is set."""
    tags = (
        regexp_extract(html, pattern, 1)
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return coalesce(*(nullif(tag, lit("")) for tag in tags))

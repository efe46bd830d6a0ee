"""Strict parsing of CSV lines.

Spark's CSV reader tolerates malformed quoting and cannot distinguish empty fields from missing ones.
Loads that must account for every line need to detect both, so lines are read as text and split here.
"""

from __future__ import annotations

import re

from geovalue.functions.literals import string

NULL_MARKER = "\\N"


def split_line(line: str, field_count: int, enclosure: str = "") -> str:
    """Split a line into an array, or return null unless it has `field_count` well-formed fields.

    `enclosure` is the quote character. If it is empty, every comma is a delimiter. Otherwise a field
    is either quoted, with embedded quotes doubled, or contains no quotes or commas. Fields equal to
    `NULL_MARKER` become null.
    """
    if len(enclosure) > 1 or enclosure == ",":
        raise ValueError(
            "The enclosure must be one character other than a comma, or empty."
        )
    if enclosure:
        quote = re.escape(enclosure)
        # Possessive quantifiers prevent the regex engine from recursing on very long fields.
        quoted = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
        unquoted = f"[^{quote},]*+"
        field_pattern = f"(?:{quote}{quoted}{quote}|{unquoted})"
        capture_pattern = f"{quote}?+((?<={quote}){quoted}|{unquoted}){quote}?,"
        raw_fields = (
            f"regexp_extract_all(concat({line}, ','), {string(capture_pattern)}, 1)"
        )
        value_expr = f"replace(text, {string(enclosure * 2)}, {string(enclosure)})"
    else:
        field_pattern = "[^,]*+"
        raw_fields = f"split({line}, ',')"
        value_expr = "text"
    line_pattern = rf"\A{field_pattern}(?:,{field_pattern}){{{field_count - 1}}}\z"
    parsed_fields = f"transform({raw_fields}, text -> IF(text = {string(NULL_MARKER)}, NULL, {value_expr}))"
    return f"IF({line} RLIKE {string(line_pattern)}, {parsed_fields}, NULL)"

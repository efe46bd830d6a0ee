"""Typed field definitions for text files, each with a parsing and validation rule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from geovalue.functions.literals import string, string_literals

MAX_UNSIGNED = 2**32 - 1
MAX_TEXT_BYTES = 255


@dataclass(frozen=True)
class Field:
    """A typed field. `parse` maps a raw-text SQL expression to a typed one, null if invalid."""

    name: str
    data_type: str
    parse: Callable[[str], str]
    nullable: bool = False


def _full_match_expr(text_expr: str, pattern: str) -> str:
    anchored_pattern = string(rf"\A{pattern}\z")
    return f"{text_expr} RLIKE {anchored_pattern}"


def _pattern_field(name: str, data_type: str, pattern: str) -> Field:
    """Define a field that must match `pattern` before casting, as Spark's casts are lenient."""

    def parse(raw: str) -> str:
        return f"try_cast(IF({_full_match_expr(raw, pattern)}, {raw}, NULL) AS {data_type})"

    return Field(name, data_type, parse)


def free_text(name: str) -> Field:
    return Field(
        name,
        "string",
        lambda raw: f"IF(octet_length({raw}) <= {MAX_TEXT_BYTES}, {raw}, NULL)",
    )


def short_text(name: str, max_characters: int, trim_end: bool = False) -> Field:
    def parse(raw: str) -> str:
        text = f"rtrim({raw})" if trim_end else raw
        return f"IF(length({text}) <= {max_characters}, {text}, NULL)"

    return Field(name, "string", parse)


def one_of(name: str, *values: str) -> Field:
    return Field(
        name,
        "string",
        lambda raw: f"IF({raw} IN ({string_literals(values)}), {raw}, NULL)",
    )


def integer(name: str) -> Field:
    return _pattern_field(name, "int", "-?[0-9]+")


def decimal(name: str, precision: int, scale: int) -> Field:
    """Define a decimal field. Digits beyond `scale` are rounded half away from zero."""
    return _pattern_field(name, f"decimal({precision},{scale})", r"-?[0-9]+(\.[0-9]+)?")


def unsigned(name: str, nullable: bool = False) -> Field:
    def parse(raw: str) -> str:
        number = f"try_cast({raw} AS bigint)"
        return f"IF({_full_match_expr(raw, '[0-9]+')} AND {number} <= {MAX_UNSIGNED}, {number}, NULL)"

    return Field(name, "bigint", parse, nullable)


def day(name: str) -> Field:
    """Define a yyyy-MM-dd date field. An optional trailing HH:mm time is dropped."""
    pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9])?"
    return _pattern_field(name, "date", pattern)

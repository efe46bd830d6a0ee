"""SQL expressions for looking up keys in the tags of map features."""

from __future__ import annotations

from collections.abc import Sequence

from geovalue.functions.literals import string_literals


def has_any_key(tags: str, keys: Sequence[str]) -> str:
    """Check whether the `tags` map contains any of `keys`, regardless of value."""
    return f"coalesce(arrays_overlap(map_keys({tags}), array({string_literals(keys)})), false)"


def present_keys(tags: str, keys: Sequence[str]) -> str:
    """Return the subset of `keys` present in the `tags` map, sorted alphabetically."""
    return f"array_intersect(array({string_literals(sorted(keys))}), map_keys({tags}))"

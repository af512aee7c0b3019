"""Natural key expressions that ignore case and surrounding spaces."""

from collections.abc import Sequence

from tillhouse.functions.parsing import clean

# Separator and null marker of the hash input. Keys in existing warehouses depend on both.
KEY_SEPARATOR = "|"
NULL_MARKER = "<null>"


def key_text(columns: Sequence[str]) -> str:
    """Return SQL that concatenates the cleaned, lowercased columns without escaping them.

    Columns are lowercased separately, so a non-ASCII character in one does not disable the ASCII
    fast path for the others.
    """
    parts = ", ".join(
        f"coalesce(lower({clean(column)}), '{NULL_MARKER}')" for column in columns
    )
    return f"concat_ws('{KEY_SEPARATOR}', {parts})"


def natural_key(columns: Sequence[str]) -> str:
    """Return SQL for the MD5 hex digest of :func:`key_text`; never null."""
    return f"md5({key_text(columns)})"

"""Key text: how key values are written into registers and reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from parity.functions.render import KEY_SEP, NULL_TOKEN


def key_text(cols: list[Column], null_as: str = "") -> Column:
    """Key values in column order joined by TAB; NULL written as ``null_as``."""
    return F.concat_ws(KEY_SEP, *[F.coalesce(c.cast("string"), F.lit(null_as)) for c in cols])


def report_key_text(cols: list[Column]) -> Column:
    """Key text for a diff report: NULL written as ``\\N``."""
    return key_text(cols, null_as=NULL_TOKEN)


def key_mask(columns: list[str], keys: list[str]) -> str:
    """The ``0``/``1`` key mask of ``keys`` over ``columns`` (e.g. ``1100``)."""
    return "".join("1" if c in keys else "0" for c in columns)


def keys_from_mask(columns: list[str], mask: str) -> list[str]:
    """Key column names selected by a ``0``/``1`` mask, in column order."""
    if len(mask) != len(columns) or set(mask) - {"0", "1"}:
        raise ValueError(f"key mask {mask!r} does not fit {len(columns)} columns")
    return [c for c, m in zip(columns, mask) if m == "1"]

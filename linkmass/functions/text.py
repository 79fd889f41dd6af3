"""Text rules of the link files and the score files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmass.functions.exact import UNITS_TYPE

TAB = "\t"
# Separator of adjacency list items, and the bracket characters around a list.
ITEM_SEPARATOR = ", "
LIST_BRACKETS = "[]"


def is_hidden_path(path: Column) -> Column:
    """True for a file that text readers skip.

    A path is hidden when any segment after the first starts with ``_`` or
    ``.`` (``_SUCCESS``, ``_temporary/...``, ``.part-00000.crc``).
    """
    return path.contains("/_") | path.contains("/.")


def tab_fields(value: Column) -> Column:
    """Split a line on every TAB, keeping trailing empty fields."""
    return F.split(value, TAB, -1)


def list_items(field: Column) -> Column:
    """Items of a printed list field: brackets deleted, split on ``", "``.

    Trailing empty items are dropped, so ``"[]"`` is one empty item and
    ``"[, ]"`` is no item at all (an empty array).
    """
    bare = F.translate(field, LIST_BRACKETS, "")
    trimmed = F.regexp_replace(bare, r"(, )+\z", "")
    return F.when((bare != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ITEM_SEPARATOR, -1)
    )


def score_text(units: Column) -> Column:
    """Print a score given in units the way the score files do.

    ``0`` for zero; a plain decimal with exactly 20 places when the units
    have 15 or more digits; otherwise scientific notation of the unit digits,
    ``d.ddd`` (no point for one digit), ``E`` and ``digit count - 21``.
    """
    digits = units.cast(UNITS_TYPE).cast("string")
    count = F.length(digits)
    padded = F.lpad(digits, F.greatest(count, F.lit(21)), F.lit("0"))
    whole =F.call_function("substr", padded, F.lit(1), F.length(padded) - 20)
    frac = F.call_function("substr", padded, F.length(padded) - 19, F.lit(20))
    plain = F.concat(whole, F.lit("."), frac)
    rest = F.call_function("substr", digits, F.lit(2))
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(count > 1, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.lit("E"),
        (count - 21).cast("string"),
    )
    return (
        F.when(units.cast(UNITS_TYPE) == 0, F.lit("0"))
        .when(count >= 15, plain)
        .otherwise(scientific)
    )


def parse_amount(text: Column) -> Column:
    """Read a printed amount: commas deleted, spaces around ignored, plain or
    scientific, rounded half up to 20 places. Unreadable text gives null."""
    return F.trim(F.translate(text, ",", "")).try_cast("decimal(38,20)")

"""Column expressions for the labelled-matrix text format.

A line is ``row_label TAB cell("," cell)*`` with ``cell := col_label "_" value``.

* Row label: text before the first TAB. Cell field: text between the first and second TAB, or to
  the end of the line; later TAB fields are ignored.
* Trailing commas of the cell field are dropped; the rest splits at every comma.
* Column label: text before the first ``_``. Value: text between the first and second ``_``, or to
  the end of the cell; later fields are ignored.
* A value is an optional sign and ASCII digits within 64-bit range. Labels are opaque strings.

Malformed lines get the first broken rule as their reason, in this order: ``no_tab`` (no TAB at
all, blank lines included), ``no_cells`` (the cell field is empty once trailing commas are
dropped), ``bad_cell`` (an empty cell, a cell without ``_`` or one with an empty value) and
``bad_value`` (a value that is not a signed integer or is beyond 64 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a matrix line is malformed, in the order the rules are checked.
REASONS = ("no_tab", "no_cells", "bad_cell", "bad_value")
# A well-formed value: optional sign, then ASCII digits only (Java regex).
VALUE_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_label(line: Column | str) -> Column:
    """Text before the first TAB."""
    return F.substring_index(_col(line), "\t", 1)


def cell_field(line: Column | str) -> Column:
    """Text between the first and second TAB, trailing commas removed."""
    line = _col(line)
    after_tab = F.substring(line, F.instr(line, "\t") + 1, F.lit(2**31 - 1))
    return F.regexp_replace(F.substring_index(after_tab, "\t", 1), F.lit(r",+\z"), F.lit(""))


def cell_texts(line: Column | str) -> Column:
    """The cells of a line as an array of ``label_value`` strings."""
    return F.split(cell_field(line), ",")


def cell_label(cell: Column) -> Column:
    """Column label of one cell: text before the first ``_``."""
    return F.substring_index(cell, "_", 1)


def cell_value_text(cell: Column) -> Column:
    """Value text of one cell: between the first and second ``_``, or to the end."""
    return F.substring_index(F.substring_index(cell, "_", 2), "_", -1)


def malformed_reason(line: Column | str) -> Column:
    """The first rule ``line`` breaks, or NULL for a well-formed line."""
    line = _col(line)
    field = cell_field(line)
    cells = F.split(field, ",")

    def bad_cell(c: Column) -> Column:
        return (c == "") | (F.instr(c, "_") == 0) | (cell_value_text(c) == "")

    def bad_value(c: Column) -> Column:
        v = cell_value_text(c)
        return ~v.rlike(VALUE_PATTERN) | v.try_cast("bigint").isNull()

    return (
        F.when(F.instr(line, "\t") == 0, F.lit(REASONS[0]))
        .when(field == "", F.lit(REASONS[1]))
        .when(F.exists(cells, bad_cell), F.lit(REASONS[2]))
        .when(F.exists(cells, bad_value), F.lit(REASONS[3]))
    )


def format_cell(label: Column, value: Column) -> Column:
    """``label_value`` with the value in base 10."""
    return F.concat(label, F.lit("_"), value.cast("string"))

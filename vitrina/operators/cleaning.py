"""Clean-layer operators: exact-copy removal, text filling and column hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text written into every null string cell of the clean layer ("no data").
MISSING_TEXT = "SIN_DATO"


def dedupe(df: DataFrame) -> DataFrame:
    """Keep one row per group of rows equal in every column (nulls equal).

    Rows that share only a key all stay. Spark aggregates map-side before the
    shuffle, so heavily repeated rows are collapsed early.
    """
    return df.distinct()


def row_digest(df: DataFrame) -> Column:
    """16 bytes that stand for a whole row: equal rows, nulls included, have the same.

    Half a SHA-256 hash, so different rows never share one in practice.
    """
    return struct_digest(F.struct(*df.columns))


def struct_digest(row: Column) -> Column:
    """:func:`row_digest` of a row held in one struct column."""
    return F.substring(F.unhex(F.sha2(F.to_json(row), 256)), 1, 16)


def fill_missing_text(df: DataFrame, sentinel: str = MISSING_TEXT) -> DataFrame:
    """Replace nulls in string columns; other types keep their nulls."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not string_cols:
        return df
    return df.na.fill(sentinel, subset=string_cols)


def clean_table(df: DataFrame, sentinel: str = MISSING_TEXT) -> DataFrame:
    """Clean-layer form of a raw table: dedupe first, then fill.

    Rows made equal by the filling are not merged again, and running it on
    its own output changes nothing.
    """
    return fill_missing_text(dedupe(df), sentinel)


def protect_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Append ``<col>_hash``: hex SHA-256 of the value's UTF-8 text.

    The plain columns are kept. The hash is unsalted, so over a handful of
    possible values it is a stable code, not anonymisation. Absent columns
    are skipped.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({
        f"{c}_hash": F.sha2(F.col(c).cast("string"), 256) for c in present
    })

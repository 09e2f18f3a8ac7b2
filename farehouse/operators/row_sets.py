"""Sets of source file row numbers, stored as bitmaps.

Row numbers are dense, so one word represents up to 64 rows. This shrinks join inputs by the same
factor, and also shuffles when rows are in file order. A large file is split across many words.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_WORD = "shiftright(source_row_number, 6) AS row_word"
_ROW_BIT = "shiftleft(1L, int(source_row_number & 63))"


def row_bitmap_agg(condition: str) -> Column:
    """Aggregate a ``ROW_WORD`` group into a bitmap of the rows matching the SQL ``condition``."""
    return F.expr(f"bit_or(if({condition}, {_ROW_BIT}, 0))")


def flag_matching_rows(
    df: DataFrame, lookup_df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Add one flag per condition, true if a ``lookup_df`` row with the same file and row number satisfies it."""
    bitmaps = lookup_df.groupBy("source_file", F.expr(ROW_WORD)).agg(
        *(
            row_bitmap_agg(condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        df.selectExpr("*", ROW_WORD)
        .join(bitmaps, ["source_file", "row_word"], "left")
        .selectExpr(
            *df.columns,
            *(f"(({name} & {_ROW_BIT}) != 0) IS TRUE AS {name}" for name in conditions),
        )
    )

"""Row numbering within large groups without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, by: Sequence[str], blocks: Sequence[tuple[str, bool]],
                within: Sequence[Column], out: str = "position") -> DataFrame:
    """Number the rows of each ``by`` group from 1.

    Rows are ordered by the ``blocks`` columns (name, ascending?) and then by
    the ``within`` sort expressions.  A single window over ``by`` would send a
    whole group (say, a team with a third of all rows) to one task.  Instead
    one aggregate counts the rows of every block, a window over those
    per-block counts gives each block the number of rows sorted before it, and
    rows are numbered only inside their block.  The window over counts holds
    one row per block, not one per input row.  Block columns must not be NULL.
    """
    by = list(by)
    names = [b for b, _ in blocks]
    keys = by + names
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    block_order = [F.col(b).asc() if up else F.col(b).desc() for b, up in blocks]
    before = (Window.partitionBy(*by).orderBy(*block_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = df.join(offsets, keys, "inner")
    inner = Window.partitionBy(*keys).orderBy(*within)
    ordered = joined.withColumn(out, (F.row_number().over(inner) + F.col("_offset")).cast("long"))
    return ordered.select(*df.columns, out)

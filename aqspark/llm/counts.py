"""The most frequent entries of a table of counts, few enough for every task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(table: DataFrame, most: int, *columns: str) -> tuple[pa.Table, bool]:
    """``columns`` of the rows with the largest ``n``, at most ``most`` of them,
    and whether that is all rows.

    The bound between held and other rows lies between two steps of a scale of
    eighths of a doubling, so only the sizes of the steps are gathered to find it.
    """
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(((r[0], r[1]) for r in table.groupBy(step).count().collect()), reverse=True)
    held, lowest = 0, 1 << 20
    for at, size in sizes:
        if held + size > most:
            break
        held, lowest = held + size, at
    return table.where(step >= lowest).select(*columns).toArrow(), held == sum(n for _, n in sizes)

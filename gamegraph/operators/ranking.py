"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows per group by ``order_by``, numbered from 1 in ``place``.

    Spark also applies the limit on the map side, for limits up to 1,000 by default, so a skewed
    group shuffles at most ``top_n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order_by: str
) -> DataFrame:
    """Return the latest row for each key, as determined by the ``order_by`` columns."""
    return top_per_group(df, keys, [desc(column) for column in order_by], 1).drop(
        "place"
    )

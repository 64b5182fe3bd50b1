"""Per-window top-N rankings.

Ranking order is count descending, then the ranked key ascending in code-point
order with null last, so ties resolve the same way in every form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], item: str, score: str, n: int,
                    rank: str = "rank") -> DataFrame:
    """Keep the ``n`` best items per group by ``score`` descending, ``item`` ascending (null last).

    A ``row_number() <= n`` filter is planned as a WindowGroupLimit: each task
    keeps its own top ``n`` per group before the shuffle, so a group never moves
    more than ``n`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(item).asc_nulls_last())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def top_n_by_accumulator(df: DataFrame, groups: Sequence[str], item: str, score: str, n: int,
                         rank: str = "rank", salts: int = 16) -> DataFrame:
    """The same ranking from per-group accumulators of (score, item) pairs.

    Each group is first split by a hash of the item into ``salts`` parts; each
    part keeps its own sorted top ``n`` (array_sort + slice over a collected list)
    and the final step ranks at most ``salts * n`` candidates per group.  The
    top ``n`` of a union is the top ``n`` of the parts' top ``n``, so the result
    is exact while no accumulator holds more than a part of a group.
    """
    entry = F.struct(
        (-F.col(score)).alias("neg"),
        F.col(item).isNull().alias("isnull"),
        F.col(item).alias("item"),
        F.col(score).alias("score"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(item)), F.lit(salts)))
    parts = salted.groupBy(*groups, "_salt").agg(
        F.slice(F.array_sort(F.collect_list(entry)), 1, n).alias("_top"))
    merged = parts.groupBy(*groups).agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_top"))), 1, n).alias("_top"))
    ranked = merged.select(*groups, F.posexplode("_top").alias("_pos", "_e"))
    return ranked.select(*groups, (F.col("_pos") + 1).cast("int").alias(rank),
                         F.col("_e.item").alias(item), F.col("_e.score").alias(score))

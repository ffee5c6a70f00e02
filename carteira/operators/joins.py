"""Moving rows: joins against small derived tables without a shuffle, and one exchange for all steps within a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import shared_dir

# Largest size of a derived side, written out as text, that is broadcast.
BROADCAST_BYTES = 64 << 20
# Rows of the history that one task holds at a time.
TASK_ROWS = 250_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
               byte_limit: int = BROADCAST_BYTES, prune: str | None = None) -> DataFrame:
    """Join ``big`` with a derived table that is expected to be small.

    The small side is computed once and written to the cluster's checkpoint
    folder. Unlike a cached table, it belongs to this join alone, so a later run
    in the same session sees files that have landed since. At most
    ``byte_limit`` bytes are broadcast to every executor, so the big side is not
    shuffled and a hot key cannot overload one task. A larger side is joined
    through a shuffle, where adaptive execution splits skewed partitions.

    With ``prune`` naming a join key of an inner or semi join, the values of that
    key on a broadcast side also filter the big side. The filter reaches the
    Parquet scan and skips row groups whose statistics exclude the values:
    picking the newest dates then reads the files of those days, not the whole
    history.
    """
    shared_dir(big.sparkSession)
    small = small.checkpoint()
    size = small.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= byte_limit:
        if prune is not None and how in ("inner", "left_semi"):
            # Part of a side that was just found to be small.
            big = big.where(F.col(prune).isin([r[0] for r in small.select(prune).distinct().collect()]))
        small = F.broadcast(small)
    return big.join(small, on, how)


def together(rows: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
    """``rows``, derived from ``history``, with those of equal ``keys`` in one task.

    Every aggregation or window whose keys include these then needs no exchange of its own. The number of tasks follows
    the rows of the history, so what a task holds in memory does not grow with them. The size in bytes is no guide:
    daily copies compress so well that a file of few megabytes has millions of rows. Parquet files state their rows,
    which makes counting them cheap.
    """
    return rows.repartition(history.count() // TASK_ROWS + 1, *keys)

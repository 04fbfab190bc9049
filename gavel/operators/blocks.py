"""Lag operations over integer-indexed sequences that may be too long for one task.

Each sequence is partitioned into blocks of `BLOCK_SIZE` consecutive positions. Positions are unique
within a sequence, so a block has at most that many rows regardless of sequence length. Windows run
within a block, and the few boundary rows it needs from earlier blocks are replicated into it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.tasks import repartition_by_size

BLOCK = "_block"

_BLOCK_BITS = 12
BLOCK_SIZE = 1 << _BLOCK_BITS


def block_id(position: Column | str) -> Column:
    """Return the id of the block that contains `position`."""
    return F.shiftright(position, _BLOCK_BITS)


def is_original_row(position: str) -> Column:
    """Return a predicate that is false for boundary rows replicated from an earlier block."""
    return F.col(BLOCK) == block_id(position)


def with_boundary_rows(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    values: Sequence[str] = (),
    spanning: DataFrame | None = None,
) -> DataFrame:
    """Add `BLOCK`, and replicate into each block the last preceding row of its sequence.

    A boundary row contains `keys`, `position` and `values`; its other columns are null. It may come
    from any earlier block, so sequences can have gaps of any size. Finding these rows takes a
    second pass over `rows` or, if given, over `spanning`: the rows of the sequences that may span
    multiple blocks.
    """
    block = block_id(position).alias(BLOCK)
    last_rows = (
        (rows if spanning is None else spanning)
        .groupBy(*keys, block)
        .agg(
            F.max(position).alias(position),
            *(F.max_by(name, position).alias(name) for name in values),
        )
    )
    next_block = F.lead(BLOCK).over(Window.partitionBy(*keys).orderBy(BLOCK))
    boundary_rows = last_rows.withColumn(BLOCK, next_block).filter(
        F.col(BLOCK).isNotNull()
    )
    return rows.select("*", block).unionByName(boundary_rows, allowMissingColumns=True)


def with_previous(
    rows: DataFrame, keys: Sequence[str], position: str, values: Sequence[str] = ()
) -> DataFrame:
    """Add `previous_<name>` for `position` and `values`, from the preceding row in the sequence."""
    window = Window.partitionBy(*keys, BLOCK).orderBy(position)
    lags = {
        f"previous_{name}": F.lag(name).over(window) for name in (position, *values)
    }
    blocks_df = with_boundary_rows(rows, keys, position, values)
    return blocks_df.withColumns(lags).filter(is_original_row(position)).drop(BLOCK)


def with_lags(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    values: Sequence[str],
    depth: int,
    estimated_rows: int = 0,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Add `<name>_<k>`, the value `k` rows earlier, for each of `values` and `k` up to `depth`.

    Rows in the last `depth` positions of a block are replicated into the next block, which avoids a
    second pass. A lagged row is therefore only guaranteed to be found if it is at most `depth`
    positions back, which always holds in a sequence without gaps.

    `estimated_rows` determines the number of tasks. Each output partition is sorted by the
    `sorted_by` columns, which must be constant within a sequence.
    """
    target_blocks = F.sequence(block_id(position), block_id(F.col(position) + depth))
    window = Window.partitionBy(*sorted_by, *keys, BLOCK).orderBy(position)
    lags = {
        f"{name}_{lag}": F.lag(name, lag).over(window)
        for lag in range(1, depth + 1)
        for name in values
    }
    blocks_df = repartition_by_size(
        rows.withColumn(BLOCK, F.explode(target_blocks)), estimated_rows, *keys, BLOCK
    )
    return blocks_df.withColumns(lags).filter(is_original_row(position)).drop(BLOCK)

"""Skew-tolerant joins between a large DataFrame and a lookup table.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A lookup table that was just aggregated by the join key does not, so these joins salt hot keys
explicitly. Salting reshuffles both sides, which lets AQE handle any milder skew that remains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from gavel.operators.sketches import find_frequent_values
from gavel.operators.tasks import task_count
from gavel.session import shuffle_partitions

SALT = "_salt"

_HOT_KEY_FRACTION = 0.01
_MAX_BROADCAST_ROWS = 10_000
_MAX_BROADCAST_BYTES = 16 * 2**20
_FILTER_WORDS = 2**20
_ROWS_PER_SALT = 500_000
_MAX_SALTED_KEYS = 2**18
_MAX_RANGES = 64
# Keys that are equal after this right shift share a range. The last shift leaves at most 64 ranges.
_RANGE_BITS = (4, 12, 20, 28, 58)


def hot_key_condition(rows: DataFrame, column: str) -> Column:
    """Return a predicate matching nulls and values of `column` found in about 1% or more of `rows`.

    This scans the column once and collects at most about 100 values to the driver.
    """
    hot_keys = (
        find_frequent_values(rows, column, _HOT_KEY_FRACTION).select(column).collect()
    )
    return F.col(column).isin([value for (value,) in hot_keys]) | F.col(column).isNull()


def _with_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Add `SALT` to distribute the rows matching `is_hot` across all partitions.

    The salt is a hash of the row and its partition id. This spreads out duplicate rows while
    remaining deterministic across task retries.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    salt = F.pmod(row_hash, F.lit(_salts(rows))).cast("int")
    return rows.withColumn(SALT, F.when(is_hot, salt).otherwise(0))


def _explode_salts(lookup: DataFrame, is_hot: Column) -> DataFrame:
    """Add `SALT`, replicating the rows matching `is_hot` for every salt `_with_salt` can assign."""
    salts = F.sequence(F.lit(0), F.when(is_hot, _salts(lookup) - 1).otherwise(0))
    return lookup.withColumn(SALT, F.explode(salts))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup`, salting the keys matching `is_hot` across all partitions.

    `is_hot` is a predicate on the join keys. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    return (
        _with_salt(rows, is_hot)
        .join(_explode_salts(lookup, is_hot), [*on, SALT], how)
        .drop(SALT)
    )


def join_broadcast_if_small(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Inner join to a narrow lookup table that is expected, but not guaranteed, to be small.

    Uses a broadcast join if it has at most `_MAX_BROADCAST_ROWS` rows, and a salted join otherwise.
    """
    collected = lookup.limit(_MAX_BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows > _MAX_BROADCAST_ROWS:
        return salted_join(rows, lookup, [on], hot_key_condition(rows, on))
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(collected, lookup.schema)), on
    )


class KeySalter:
    """Salts each key with more than `_ROWS_PER_SALT` rows into groups of about that size.

    One scan of the key columns finds the hot keys. The hashes of the `_MAX_SALTED_KEYS` most
    frequent are collected and broadcast, which by default covers any table of up to 10^11 rows.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        self._key = _key_hash(rows, on)
        hot_keys = (
            rows.groupBy(self._key.alias("_key"))
            .agg(F.ceil(F.count("*") / _ROWS_PER_SALT).alias("_salts"))
            .filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
        collected = hot_keys.toArrow()
        self._hot = (
            rows.sparkSession.createDataFrame(collected) if collected.num_rows else None
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add `SALT`, a hash of the row and its partition id, so duplicate rows also spread out."""
        hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        return self._with(
            rows, F.when(F.isnull("_salts"), 0).otherwise(F.pmod(row_hash, "_salts"))
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Add `SALT`, replicating each row for every salt that `spread` can assign to its key."""
        return self._with(
            lookup, F.explode(F.sequence(F.lit(0), F.nvl("_salts", F.lit(1)) - 1))
        )

    def _with(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows.withColumn(SALT, F.explode(F.array(F.lit(0))))
        with_salt_counts = rows.join(
            F.broadcast(self._hot), self._key == F.col("_key"), "left"
        )
        return with_salt_counts.withColumn(SALT, salt).drop("_key", "_salts")


def is_broadcastable(rows: DataFrame) -> bool:
    """Check if `rows` is small enough to broadcast. This scans it once, so materialize it first."""
    byte_sizes = [F.lit(8 + 8 * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            byte_sizes.append(F.zeroifnull(F.octet_length(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            byte_sizes.append(F.zeroifnull(F.octet_length(F.to_json(field.name))))
    return (
        rows.agg(F.zeroifnull(F.sum(sum(byte_sizes)))).first()[0]
        <= _MAX_BROADCAST_BYTES
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a materialized lookup table with few rows per key.

    The table is broadcast if it is small enough; otherwise hot keys are salted with `KeySalter`.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    salter = KeySalter(rows, on)
    return salter.spread(rows).join(salter.copy(lookup), [*on, SALT], how).drop(SALT)


def join_with_bounded_tasks(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], like: DataFrame
) -> DataFrame:
    """Left join `rows` to a `summary` with one row per join key, keeping task sizes bounded.

    `like` is a cheap proxy for `rows` that contains each key at least as often. If it is small, the
    join is left to AQE; otherwise hot keys are salted with `KeySalter`, and a shuffle hash join
    avoids sorting.
    """
    num_tasks = task_count(rows.sparkSession, like.count())
    if num_tasks is None:
        return rows.join(summary, list(on), "left")
    salter, keys = KeySalter(like, on), [*on, SALT]
    replicated = salter.copy(summary).repartition(num_tasks, *keys).hint("shuffle_hash")
    return (
        salter.spread(rows)
        .repartition(num_tasks, *keys)
        .join(replicated, keys, "left")
        .drop(SALT)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is in `keys`, plus false positives, without shuffling `rows`.

    Use before a join to keep most wide rows out of the shuffle. The keys are broadcast as a
    single-hash Bloom filter of at most `_FILTER_WORDS` 64-bit words. The false positive rate is
    about 1.5% per million keys.
    """
    return split_by_keys(rows, keys, on)[0]


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows `prefilter_by_keys` keeps and drops. Equal keys, even null, stay together."""
    key_hash = _key_hash(rows, on)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    bitmap = F.broadcast(bitmap)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def key_range_predicate(rows: DataFrame, *columns: str) -> Column:
    """Build a range predicate on integer `columns` that matches all of `rows` and few others.

    Applied to a large stored table before joining it to `rows`, it lets Parquet skip irrelevant
    files and pages. Ranges of the first column are widened until at most `_MAX_RANGES` remain, and
    each includes the min/max bounds of the other columns within that range.
    """
    min_max_exprs = [agg_func(name) for name in columns for agg_func in (F.min, F.max)]
    for bits in _RANGE_BITS:
        ranges_df = rows.groupBy(F.shiftright(columns[0], bits)).agg(*min_max_exprs)
        ranges = ranges_df.dropna().take(_MAX_RANGES + 1)
        if len(ranges) <= _MAX_RANGES:
            break
    template = " AND ".join(f"{name} BETWEEN {{}} AND {{}}" for name in columns)
    return F.expr(
        " OR ".join(template.format(*bounds) for _, *bounds in ranges) or "false"
    )


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so narrower integers hash identically."""
    return F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )


def _salts(rows: DataFrame) -> int:
    return 2 * shuffle_partitions(rows.sparkSession)

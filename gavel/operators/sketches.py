"""Fixed-size sketches computed in a single pass, without shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import shuffle_partitions

# Allowed count error, as a fraction of the requested minimum frequency.
_TOLERANCE = 0.1
# A frequent-items sketch with `n` counters is off by at most `_SKETCH_ERROR / n` of the row count.
_SKETCH_ERROR = 3.5


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce `df` to at most the number of shuffle partitions, without a shuffle.

    Each partition produces a sketch and a single task merges them all, so the partition count must
    scale with the cluster size rather than the data size.
    """
    return df.coalesce(shuffle_partitions(df.sparkSession))


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return every value that occurs in at least `min_fraction` of the rows, ignoring nulls.

    Each value comes with its approximate count (`estimate`) and the row count (`total`). The error
    is at most a tenth of `min_fraction`, so no value below `0.8 * min_fraction` is returned.
    """
    error = _TOLERANCE * min_fraction
    top_k = int(1 / (min_fraction - 2 * error))
    num_counters = int(_SKETCH_ERROR / error)
    top_values = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(num_counters)
    )
    return (
        coalesce_for_sketch(df.dropna(subset=[column]))
        .agg(top_values.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top").alias(column, "estimate"), "total")
        .filter(F.col("estimate") >= (min_fraction - error) * F.col("total"))
    )

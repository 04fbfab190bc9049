"""Sample texts and table helpers for the tests. All content is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources.tables import create_small_df

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = """
    digest file row seen anchor fingerprint component key part score y id name document hash token
    host path pattern message position count _salt _slice _0 _metadata
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "  leading and trailing  ",
    "ÉCOLE école İstanbul STRASSE straße",
    "no\u00a0break \u00a0 em\u2003 space \u3000 x \u0085 y",
    "漢字とかな 😀🧪 \U0010ffff nul\x00byte",
    "marks ▁ and▁▁ ▁▁ runs" + " " * 70 + "end",
    "it's we'll <s> </s> <unk> <0x41> <|endoftext|> a <|endoftext|>b \n\n c\n",
    "ab" * 300,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words mixed with stop words at a realistic frequency."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with all `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(2).write.mode("append").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

"""Near-duplicate detection by 64-bit SimHash fingerprints of word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.pigeonhole import BITS, find_hamming_pairs
from gavel.llm.texts import map_texts
from gavel.operators.joins import lookup_join
from gavel.sources.scratch import Scratch

_SEED = 42
_SHINGLES_PER_BLOCK = 2**15


def compute_simhash(text: bytes, shingle_size: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is lower-cased (A to Z only) and split on ASCII whitespace, and the words of a shingle
    are joined with spaces. Shingles are not deduplicated. A text with fewer than `shingle_size`
    words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        block := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BLOCK), "<u8")
    ):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id` per document.

    Fingerprints share an edge if they differ in at most `distance` bits, and `component_id` is the
    smallest id in the connected component. Only distinct fingerprints are joined, so exact
    duplicates add no edges.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate rows and null ids are preserved, and `component_id` is null only if every
    id in the component is null. Other columns are ignored, and empty input returns no rows.
    """

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_simhash(text.as_buffer().to_pybytes(), shingle_size)
                for text in texts
            ]
        ]

    result_dir = Scratch(docs.sparkSession, "fingerprints")
    fingerprints = map_texts(
        docs, [id_column], text_column, hash_texts, "fingerprint long"
    )
    fingerprints = result_dir.keep(fingerprints.toDF("doc_id", "fingerprint"))
    with Scratch(docs.sparkSession, "links") as scratch:
        vertices = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first"), F.count("*").alias("copies")
            )
        )
        edges = find_hamming_pairs(vertices.select("fingerprint"), distance, scratch)
        components = connected_components(edges, scratch).toDF(
            "fingerprint", "component"
        )
        duplicates = scratch.keep(
            lookup_join(vertices, components, ["fingerprint"], "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        min_ids = scratch.keep(
            duplicates.groupBy("component").agg(F.min("first").alias("component_id"))
        )
        clusters = lookup_join(duplicates, min_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
        clusters = result_dir.keep(clusters)
    return lookup_join(fingerprints, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )

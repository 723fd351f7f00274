"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is read once. Documents with the same fingerprint collapse into a single graph node, so exact duplicates
add no search cost. Edges and connected components stay distributed and are never collected to the driver.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.bits import FINGERPRINT_BITS, simhash_from_votes
from wardlens.llm.chunks import map_text_to_columns
from wardlens.llm.corpus import DOC_KEY_COLUMNS, select_keyed_rows, select_keyed_texts
from wardlens.llm.hamming_join import find_hamming_edges
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import with_group_minimum
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one representative row, unchanged, for each group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    # A single scalar join key lets the join reuse the shuffle from dropDuplicates.
    join_key = F.concat_ws(":", *DOC_KEY_COLUMNS).alias("key")
    representative_keys = groups.filter("is_representative").select(join_key).distinct()
    deduplicated = (
        select_keyed_rows(docs).select(join_key, "row").dropDuplicates(["key"])
    )
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's key, ``fingerprint``, group ``component_id`` and ``is_representative`` flag.

    Fingerprints within a Hamming distance of ``max_distance`` share an edge, and each connected component is a group.
    The representative is the document with the smallest id, which becomes the ``component_id``; ties go to the
    smaller text hash. Null ids sort last, so ``component_id`` is null only if every id in the group is null.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows get identical results. Empty input produces empty output. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")
    fingerprints = map_text_to_columns(
        select_keyed_texts(docs),
        lambda chunk: {"fingerprint": simhash(chunk["text"], shingle_words)},
        "fingerprint long",
    )
    # Salt the final join so that documents with a skewed fingerprint are spread across all tasks.
    salt = F.pmod(
        F.xxhash64(*DOC_KEY_COLUMNS), F.lit(shuffle_partitions(docs.sparkSession))
    )
    salted = materialize(fingerprints).withColumn("salt", salt)
    components = connected_components(
        find_hamming_edges(
            materialize(salted.select("fingerprint").distinct()), max_distance
        )
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    min_keys = salted.groupBy("fingerprint", "salt").agg(F.min(sort_key).alias("first"))
    labelled = min_keys.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = with_group_minimum(
        labelled, ["component"], "first", "representative"
    )
    return salted.join(representatives, ["fingerprint", "salt"]).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.col("representative.doc_id").alias("component_id"),
        (sort_key == F.col("representative")).alias("is_representative"),
    )


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. Each occurrence of a shingle, joined by single
    spaces, contributes one vote with its XXH64 hash. A text shorter than a shingle is treated as a single shingle.
    """
    hashes = []
    for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
                np.uint64,
            )
        )
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Deriving bit counts from a histogram of each byte takes 8 passes over the hashes instead of 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    votes = [
        np.bincount(bin_offsets + byte_plane, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_plane in np.concatenate(hashes)
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
        .T
    ]
    return simhash_from_votes(np.hstack(votes), shingle_counts).view(np.int64)

"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

Documents are split into pieces no longer than a sequence. The packing plan is computed from the histogram of piece
lengths (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021), whose size depends only on
the sequence length. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardlens.llm.chunks import (
    Batches,
    Columns,
    expand_ranges,
    map_batches,
    from_flat_bytes,
    iter_text_chunks,
)
from wardlens.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from wardlens.llm.encoder import TOKEN_ID, Encoder, load_tokenizer
from wardlens.operators.ordered import sort_within_groups
from wardlens.session import create_local_dataframe
from wardlens.sources.folders import Location
from wardlens.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# There are few distinct lengths, so even modest groups are sliced to balance the load across tasks.
MIN_SLICE_PIECES = 16

# The (piece length, count) pairs that make up one sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_SLOTS_SCHEMA = "slot_length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Location | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise and pack documents, returning each piece with its token ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed.
    Duplicate rows are each packed, and null ids are preserved. Pieces of equal length are assigned
    in document id order. Empty input produces empty output. Other columns are ignored.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, sequence_length=sequence_length, end_id=end_id
    )
    return pack_pieces(pieces, sequence_length=sequence_length)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: Location | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into pieces of at most ``sequence_length`` tokens.

    Each piece has the document key, ``start``, ``length``, ``doc_tokens``, and ``ids`` as little-endian 32-bit
    integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_json)
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(*broadcast_tokenizer.value)
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            row_indices, piece_indices = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // sequence_length)
            )
            starts = piece_indices * sequence_length
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - starts, sequence_length
            )
            yield {
                **{name: chunk[name].take(row_indices) for name in DOC_KEY_COLUMNS},
                "start": starts,
                "length": piece_lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": from_flat_bytes(ids, np.append(0, np.cumsum(piece_lengths))),
            }

    schema = "doc_id long, text_hash long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_keyed_texts(docs), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, *, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_pieces``.

    The input's ``ids`` column may be dropped or replaced. Sequences are numbered consecutively from 0 and filled
    contiguously from offset 0. Skewed lengths, such as that of full pieces, are ranked in slices across many tasks.
    """
    materialized = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    plan = shortest_pack_first(histogram, sequence_length)
    # Safe to broadcast: each length adds at most two patterns, and a pattern has fewer than
    # sqrt(2 * sequence_length) distinct lengths.
    slots = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, _generate_slots(plan), DataType.fromDDL(_SLOTS_SCHEMA)
        )
    )
    by_length = sort_within_groups(
        materialized,
        ["length"],
        [*DOC_KEY_COLUMNS, "start", "serial"],
        min_slice_rows=MIN_SLICE_PIECES,
    )
    ranked = by_length.accumulate(rank=F.lit(1)).rows
    rank, length = F.col("rank") - 1, F.col("length")
    join_condition = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return ranked.join(slots, join_condition).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(rank_in_slot / F.col("repeats"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % F.col("repeats") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, *, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence from ``pack_documents``, with padded ``ids`` and ``lengths`` for an attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        sequence_length * TOKEN_ID.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (packing pattern, sequence count) pairs that exactly cover a histogram of piece lengths.

    Lengths are assigned longest first, always to the patterns with the most remaining capacity. If none has enough,
    the minimum number of new sequences is created for the remaining pieces of that length.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used_tokens, pattern, count = heapq.heappop(packs)
            else:
                used_tokens, pattern, count = (
                    0,
                    (),
                    -(-remaining // (capacity // length)),
                )
            if count > remaining:
                heapq.heappush(packs, (used_tokens, pattern, count - remaining))
            length_counts = dict(pattern)
            length_counts[length] = length_counts.get(length, 0) + 1
            heapq.heappush(
                packs,
                (
                    used_tokens + length,
                    tuple(length_counts.items()),
                    min(count, remaining),
                ),
            )
            remaining -= min(count, remaining)
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _generate_slots(plan: list[tuple[PackingPattern, int]]) -> Iterator[tuple]:
    """Yield a ``_SLOTS_SCHEMA`` row for each length in each pattern, with its rank range and starting position."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, first_sequence, offset
            next_rank[length] += count * repeats
            offset += length * repeats
        first_sequence += count

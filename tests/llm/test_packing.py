"""Tests that sequence packing includes every token exactly once, with no gaps and little padding."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored,
)
from tests.support import collect_multiset
from wardlens.llm.encoder import Encoder, load_tokenizer
from wardlens.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from wardlens.llm.queries import packed_pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def test_manifest_covers_every_token_once(spark, mixed_corpus, tokenizer):
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(row["text"] or "").ids, 0]
        for doc_id, row in stored(mixed_corpus).items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    pieces = packed_pieces(spark, mixed_corpus).collect()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_sequences_round_trip_with_skewed_document_lengths(spark, tokenizer):
    texts = ["the same short text"] * 4000 + [
        generate_text(seed, seed % 60) for seed in range(300)
    ]
    packed_df = pack_documents(
        create_documents_df(spark, texts), sequence_length=64, end_id=50256
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, sequence_length=64, pad_id=7).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert len(token_ids) == 64 and set(
            token_ids[sum(sequences[piece.sequence_id].lengths) :]
        ) <= {7}
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert [
        tokenizer.decode(tokens_by_doc[doc_id][:-1]) for doc_id in range(len(texts))
    ] == texts
    assert collect_multiset(packed_df) == collect_multiset(
        pack_documents(
            create_documents_df(spark, texts).repartition(5),
            sequence_length=64,
            end_id=50256,
        )
    )


def test_assigns_piece_to_pack_with_most_remaining_capacity():
    plan = shortest_pack_first({8: 1, 6: 2, 2: 1}, 10)
    assert sorted(plan) == [(((6, 1),), 1), (((6, 1), (2, 1)), 1), (((8, 1),), 1)]
    assert shortest_pack_first({1: 10**12}, 10) == [(((1, 10),), 10**11)]
    with pytest.raises(ValueError):
        shortest_pack_first({11: 1}, 10)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
@settings(deadline=None, database=None)
def test_packing_plan_preserves_length_histogram(histogram):
    plan = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern, count in plan:
        assert count > 0 and sum(length * repeats for length, repeats in pattern) <= 40
        packed_counts.update({length: repeats * count for length, repeats in pattern})
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = Encoder(*load_tokenizer(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*"  \n\n\r\t\u00a0\u0085\u3000\u0301éя漢×÷7!.'😀", "'s", "the"]
    )

    @given(
        st.lists(
            st.lists(
                fragments | st.sampled_from(EDGE_CASE_TEXTS[1:]) | st.text(max_size=3)
            ).map("".join),
            min_size=1,
        )
    )
    @settings(deadline=None, database=None, max_examples=200)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()

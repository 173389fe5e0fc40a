"""Tests comparing per-word encoding with the reference tokenizer, and count-based packing with sequential packing."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.packing import pack, plan_packing, build_sequences
from starmart.operators.frames import local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\t ",
        "\xa0",
        "\x1c",
        "'s",
        "'",
        "́",
        "Σ",
        "İ",
        "<|endoftext|>",
        "12",
        "a.",
    ]
)
LETTERS = st.text("AbJéÉЖω.,;:!?", max_size=4)


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_despite_cache_eviction(monkeypatch, name, by_words):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer_json = Path(brute_force.tokenizer_file(name)).read_text()
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == by_words

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(FRAGMENTS | LETTERS | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_same_token_ids()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=20))
def test_packing_plan_matches_sequential_packing(length_count_pairs):
    counts = Counter(dict(length_count_pairs))
    placements = {
        (length, rank): (
            first_sequence + i // pieces_per_sequence,
            offset + i % pieces_per_sequence * length,
        )
        for length, first_rank, stop_rank, first_sequence, pieces_per_sequence, offset in plan_packing(
            counts, 30
        )
        for i, rank in enumerate(range(first_rank, stop_rank))
    }
    assert placements.keys() == {
        (length, rank) for length in counts for rank in range(counts[length])
    }
    fills = brute_force.validate_sequence_fills(
        (*position, length) for (length, _), position in placements.items()
    )
    assert fills == brute_force.pack_sequentially(counts.elements(), 30)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 40_000
    )


def test_skewed_length_is_ranked_deterministically_across_partitions(spark, as_if_huge):
    pieces = spark.range(3000, numPartitions=3).select(
        "id", F.greatest(F.col("id") % 11, F.lit(7)).alias("length")
    )
    packed = pack(pieces, 32)
    assert (
        max(
            Counter(
                packed.select(F.spark_partition_id(), "offset").toPandas().iloc[:, 0]
            ).values()
        )
        < 1800
    )
    fills = brute_force.validate_sequence_fills(
        packed.select("sequence_id", "offset", "length").collect()
    )
    assert fills == brute_force.pack_sequentially(
        (row.length for row in pieces.collect()), 32
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(pack(pieces, 32))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(local_dataframe(spark, [(3,), (length,)], "length int"), 8)


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = Random(1)
    texts = [None, "", *(random_text(rng, rng.randint(1, 12)) for _ in range(40))]
    documents = with_clashing_columns(make_documents(spark, texts), "length")
    pieces = tokens.tokenize_documents(
        documents, brute_force.tokenizer_file(), end_id=1, capacity=128
    )
    packed = pack(with_clashing_columns(pieces, "offset"), 128)
    assert_columns_passed_through(packed)

    token_ids_by_doc = {
        doc_id: ids.tolist()
        for row in build_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    }
    tokenizer = Tokenizer.from_file(brute_force.tokenizer_file())
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }

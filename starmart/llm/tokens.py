"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart import files
from starmart.llm.arrays import concat_ranges, split_words
from starmart.llm.texts import valid_text_or_empty
from starmart.llm.workers import flat_map_slices, iter_slices

# Word and byte limits for each worker's token id cache. When either is exceeded, the newer half is evicted.
_REMEMBERED_WORDS = 1 << 21
_MAX_CACHE_BYTES = 48 << 20
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
# Latin, Greek or Cyrillic letters, with optional trailing punctuation.
# İ is excluded: its lowercase form ends in a combining dot, which a tokenizer merges with the punctuation.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-ҁ]+)(?P<closing>[.,;:!?]*)$"
# A tokenizer that encodes this text the same whole and word by word ignores whitespace and case, and splits off punctuation.
_PROBE_TEXT = "  It's 12.5 km,\tisn't it?\n\nÜber  ALLES... \x0b\x0c\r Yes: é \u0301a ΟΔΟΣ; no?! 'll 日本 語 End."


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into (doc_id, piece, start, length, ids) rows.

    Every piece but a document's last has exactly ``capacity`` tokens. ``ids`` holds little-endian uint32 values, and
    ``start`` is the piece's token offset in its document. ``tokenizer_file`` is a ``tokenizers`` file that only the driver
    reads; a path without a scheme is local. No special tokens are added, but any that appear literally in a text get
    their ids. Null or empty texts yield only ``end_id``. Every row is encoded, including duplicates and null ids.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    tokenizer_uri = (
        tokenizer_file
        if ":/" in tokenizer_file
        else f"file:{os.path.abspath(tokenizer_file)}"
    )
    if (definition := files.read_text(spark, tokenizer_uri)) is None:
        raise FileNotFoundError(tokenizer_file)
    tokenize_batch = partial(
        _pieces, spark.sparkContext.broadcast(definition), end_id, capacity
    )
    schema = f"doc_id {documents.select('doc_id').dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return flat_map_slices(
        documents.select(valid_text_or_empty(), "doc_id").toDF("text", "doc_id"),
        tokenize_batch,
        schema,
        _SLICE_BYTES,
    )


class Encoder:
    """A caching tokenizer wrapper that produces exactly the same ids as the underlying tokenizer.

    Most words in a corpus repeat, especially after lowercasing and splitting off trailing punctuation. If the tokenizer
    allows it, each such part is encoded once and then read from a cache, which is several times faster.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self.by_words = self._whole(probe).equals(self._by_words(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.by_words:
            return self._by_words(texts)
        return pa.concat_arrays(
            [self._whole(batch) for (batch,) in iter_slices([texts], 1 << 16)]
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words, row_indices = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        parts = pa.concat_arrays(
            [
                pc.coalesce(pc.ascii_lower(letters), words.dictionary),
                punctuation.fill_null(""),
            ]
        )
        parts = parts.take(
            np.arange(len(parts)).reshape(2, -1).T.ravel()
        ).dictionary_encode()
        token_ids = _concat_lists(
            self._looked_up(parts.dictionary).take(parts.indices),
            np.arange(0, len(parts) + 1, 2),
        )
        return _concat_lists(
            token_ids.take(words.indices),
            np.searchsorted(row_indices, np.arange(len(texts) + 1)),
        )

    def _looked_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache retains the earliest words seen, usually the most common."""
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        # Build the hash table on the few requested words and probe it with the many cached ones to keep it small.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._one_by_one(cache_misses)])
        return self._ids.take(cache_indices)

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        token_ids, token_counts = [], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(encoding.ids)
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(token_counts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(token_ids), np.uint32)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _concat_lists(lists: pa.ListArray, boundaries: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _pieces(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> dict:
    encoded = _get_encoder(definition.value).encode(texts)
    token_counts = pc.list_value_length(encoded).to_numpy().astype(np.int64) + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), end_id
    ).astype("<u4", copy=False)

    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    byte_offsets = np.cumsum(np.append(0, lengths * token_ids.itemsize)).astype(
        np.int32
    )
    return {
        "doc_id": doc_ids.take(row_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        ),
    }

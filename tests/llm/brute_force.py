"""Brute-force Python reference implementations that compute the operators' expected results."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import ascii_lower, split_words

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def connected_component_labels(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    labels = np.array([np.inf if value is None else value for value in ids], float)
    while (
        (
            min_neighbour_labels := np.where(adjacency, labels, np.inf).min(
                axis=1, initial=np.inf
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return [None if label == np.inf else int(label) for label in labels]


def embedding_duplicates(
    rows: Sequence[tuple], min_cosine: float = 0.95
) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = [np.array(row[1] or [], float) for row in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for dim in set(map(len, vectors)):
        valid_indices = [
            i
            for i, v in enumerate(vectors)
            if len(v) == dim and np.isfinite(v).all() and v.any()
        ]
        if valid_indices:
            unit_vectors = np.array(
                [vectors[i] / np.linalg.norm(vectors[i]) for i in valid_indices]
            )
            adjacency[np.ix_(valid_indices, valid_indices)] = (
                unit_vectors @ unit_vectors.T >= min_cosine
            )
    np.fill_diagonal(adjacency, False)
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), connected_component_labels(ids, adjacency)
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, n_links, component in results
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def simhash_groups(
    rows: Sequence[tuple], shingle_size: int = 3, max_distance: int = 3
) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = np.array([simhash(row[1], shingle_size) for row in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return list(
        zip(ids, fingerprints.tolist(), connected_component_labels(ids, adjacency))
    )


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    if not re.search("[0-9@]", text or ""):
        return []
    matches = (
        (kind, match)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(rows: Iterable[tuple], capacity: int = 4096) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    results = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            results.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return results


def pack_sequentially(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted token counts per sequence after large-item matching and sequential best-fit packing."""
    lengths = sorted(lengths, reverse=True)
    large = [length for length in lengths if 3 * length > capacity]
    fills = []
    small = lengths[len(large) :]
    while large:
        fills.append(large.pop(0))
        if paired_length := next(
            (length for length in large if fills[-1] + length <= capacity), 0
        ):
            large.remove(paired_length)
            fills[-1] += paired_length
    for length in small:
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def validate_sequence_fills(placements: Iterable[tuple[int, int, int]]) -> list[int]:
    """Return the sorted token counts per sequence from (sequence_id, offset, length), asserting no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return sorted(sum(length for _, length in chunks) for chunks in sequences.values())


def source_targets(
    sizes: Mapping[str | None, int], budget: float = 1.5, max_epochs: float = 2
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            src: max_epochs * sizes[src]
            for src in targets
            if targets[src] > max_epochs * sizes[src]
        }
        if not newly_capped:
            return {**capped, **targets}
        capped, weights = {**capped, **newly_capped}, {
            src: weights[src] for src in weights.keys() - newly_capped.keys()
        }

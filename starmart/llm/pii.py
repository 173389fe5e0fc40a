"""Information-theoretic PII sanitization: redact protected entities and the terms that could re-identify them.

Masking an address is not enough if a rare name next to it occurs only with that address. Following
Sánchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), an entity has an
information content of -log P(entity) bits, of which a term discloses log P(entity | term) - log P(entity). Both
probabilities are estimated over the whole corpus. A term that discloses too large a fraction is generalized to a safe
prefix, or redacted if there is none.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import (
    CharacterMap,
    CodePointBatch,
    distinct_pairs,
    group_into_lists,
    holders,
    split_words,
    find_run_starts,
)
from starmart.llm.identifiers import Span, canonicalize, find_identifiers
from starmart.llm.texts import (
    CONTENT_KEY_TYPE,
    wrap_rows,
    content_key,
    valid_text_or_empty,
    unwrap_rows,
    join_sparse_results,
)
from starmart.llm.workers import compute_columns, flat_map_slices
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory, materialize

ELLIPSIS = "…"
REDACTION_MARKER = "[REDACTED]"

# Larger slices emit fewer duplicate terms across their partial counts.
_COUNT_SLICE_BYTES = 4 << 20
_TERM = re.compile(r"[^ ]+")
_MIXING_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _term_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


_TERM_CHARACTERS = CharacterMap(_term_character)


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and redaction thresholds. Terms are case-insensitive runs of letters and digits.

    Entities are direct identifiers plus the words or phrases in ``protected``. A term co-occurs with an entity if both
    appear anywhere in the same document. It is masked if it discloses at least the fraction ``max_disclosure`` of the
    entity's information content and co-occurs with it in at least ``min_sightings`` distinct contexts. A context is
    the term's set of (previous, next) word pairs in a text, so copies of a sentence add no evidence. ``prefixes``
    lists the prefix lengths a term may be generalized to, longest first.
    """

    protected: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_sightings: int = 2
    prefixes: Sequence[int] = (4, 2)

    def entities(self, text: str, normalized: str) -> list[tuple[Span, str]]:
        """Return each entity's span and canonical name. ``normalized`` is the text with non-term characters blanked."""
        mentions = [(span, canonicalize(text, span)) for span in find_identifiers(text)]
        for match in (
            self._protected_pattern.finditer(normalized) if self.protected else ()
        ):
            mentions.append(
                (
                    Span("protected", *match.span()),
                    "protected:" + " ".join(match[0].split()),
                )
            )
        return mentions

    def generalisations(self, term: str) -> list[str]:
        return [
            term[:length] + ELLIPSIS for length in self.prefixes if length < len(term)
        ]

    @cached_property
    def _protected_pattern(self) -> re.Pattern:
        phrases = CodePointBatch.of(
            pa.array(list(self.protected), pa.string()), _TERM_CHARACTERS
        ).texts()
        alternatives = sorted(
            (" +".join(phrase.split()) for phrase in phrases), key=len, reverse=True
        )
        return re.compile(f"(?<![^ ])(?=[^ ])(?:{'|'.join(alternatives)})(?![^ ])")


def sanitize(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Sanitize ``text`` and add the ``spans`` (kind, start, end) of the original text that were changed.

    Entities are replaced by a placeholder for their kind, such as ``[EMAIL]``. In a document containing an entity,
    every occurrence of a term that discloses it is generalized or redacted, and reported with kind 'term'. Documents
    without entities are unchanged. Spans use code point offsets and are sorted by start; entities of different kinds
    may overlap.

    Null text becomes an empty string. Results depend only on the text, so null IDs and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch:
        mentions = _find_mentions(documents, policy, scratch)
        # Entities found in exactly the same texts (e.g. a long list) are disclosed by the same terms, so score only one.
        entities = (
            _find_repeated_entities(mentions, policy)
            .groupBy("texts", "digest")
            .agg(F.min("entity").alias("entity"))
        )
        disclosures = scratch.store(
            _compute_disclosures(documents, mentions, entities, policy, scratch).select(
                "entity", "term"
            )
        )
        rows = wrap_rows(documents, key=content_key(valid_text_or_empty()))
        terms_to_redact = materialize(
            _find_terms_to_redact(rows, mentions, disclosures, policy, scratch)
        )
        rows = join_sparse_results(rows, terms_to_redact, like=mentions)
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    sanitized = compute_columns(
        spark,
        partial(_sanitize_texts, policy),
        schema,
        valid_text_or_empty("row.text"),
        "hidden",
    )
    return unwrap_rows(
        rows,
        {
            "text": F.coalesce(sanitized["text"], valid_text_or_empty("row.text")),
            "spans": sanitized["spans"],
        },
    )


def find_disclosures(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return (entity, term, sightings, disclosure) for auditing the terms and prefixes that the policy masks."""
    with ScratchDirectory(documents.sparkSession) as scratch:
        mentions = _find_mentions(documents, policy, scratch)
        return materialize(
            _compute_disclosures(
                documents,
                mentions,
                _find_repeated_entities(mentions, policy),
                policy,
                scratch,
            )
        )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        valid_text_or_empty().alias("text"),
        content_key(valid_text_or_empty()).alias("key"),
    )


def _find_mentions(
    documents: DataFrame, policy: RedactionPolicy, scratch: ScratchDirectory
) -> DataFrame:
    """Return (key, entity) for each distinct entity in each input row."""
    schema = f"key {CONTENT_KEY_TYPE}, entity string"
    return scratch.store(
        flat_map_slices(
            _select_keyed_texts(documents), partial(_extract_entities, policy), schema
        )
    )


def _find_repeated_entities(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return (entity, texts, digest): the number of distinct texts containing each entity and a hash of their keys.

    Each text contributes at most one context per term, so ``min_sightings`` prunes most entities before tokenization.
    """
    digest = F.struct(
        F.bit_xor("key.high").alias("high"), F.bit_xor("key.low").alias("low")
    )
    entities = (
        mentions.distinct()
        .groupBy("entity")
        .agg(F.count("*").alias("texts"), digest.alias("digest"))
    )
    return entities.where(F.col("texts") >= policy.min_sightings)


def _compute_disclosures(
    documents: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    policy: RedactionPolicy,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find terms that disclose ``entities`` by comparing co-occurrence counts with overall document frequencies."""
    mention_counts = mentions.groupBy("key", "entity").agg(F.count("*").alias("copies"))
    mention_counts = scratch.store(
        skew_join(
            mention_counts,
            scratch.store(entities.select("entity", "texts")),
            ["entity"],
            like=mentions,
        )
    )
    texts = filter_by_bloom(
        _select_keyed_texts(documents), mention_counts, ["key"]
    ).distinct()
    terms = flat_map_slices(
        texts,
        partial(_hash_term_contexts, policy),
        f"key {CONTENT_KEY_TYPE}, term string, neighbours bigint",
    )
    cooccurrences = (
        skew_join(terms, mention_counts, ["key"], like=mention_counts)
        .groupBy("entity", "texts", "term")
        .agg(
            F.sum("copies").alias("together"),
            F.count_distinct("neighbours").alias("sightings"),
        )
    )
    cooccurrences = scratch.store(
        cooccurrences.where(F.col("sightings") >= policy.min_sightings)
    )

    is_repeated = F.col("holders") >= policy.min_sightings
    corpus = documents.select(valid_text_or_empty().alias("text"))
    partial_counts = flat_map_slices(
        corpus,
        partial(_count_document_frequencies, policy),
        "term string, holders bigint",
        _COUNT_SLICE_BYTES,
    )
    vocabulary = scratch.store(
        partial_counts.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .where(is_repeated)
    )
    entity_bits = -F.log2(F.col("texts") / max(documents.count(), 1))
    conditional_bits = -F.log2(
        F.col("sightings") / (F.col("sightings") + F.col("holders") - F.col("together"))
    )
    scores = skew_join(cooccurrences, vocabulary, ["term"]).select(
        "entity",
        "term",
        "sightings",
        (1 - F.try_divide(conditional_bits, entity_bits)).alias("disclosure"),
    )
    return scores.where(F.col("disclosure") >= policy.max_disclosure)


def _find_terms_to_redact(
    rows: DataFrame,
    mentions: DataFrame,
    disclosures: DataFrame,
    policy: RedactionPolicy,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return (key, hidden), where ``hidden`` lists the terms in each text that disclose one of its entities.

    A common entity may be disclosed by any number of terms, but a term discloses only the few entities it usually
    co-occurs with. The join therefore starts from each text's terms to limit fan-out.
    """
    at_risk_mentions = skew_join(
        mentions, disclosures.select("entity").distinct(), ["entity"]
    )
    at_risk_mentions = scratch.store(at_risk_mentions.distinct())
    texts = filter_by_bloom(rows, at_risk_mentions, ["key"]).select(
        valid_text_or_empty("row.text").alias("text"), "key"
    )
    terms = flat_map_slices(
        texts,
        partial(_build_postings, policy),
        f"term string, keys array<{CONTENT_KEY_TYPE}>",
        _COUNT_SLICE_BYTES,
    )
    terms = filter_by_bloom(terms, disclosures, ["term"]).select(
        "term", F.explode("keys").alias("key")
    )
    terms = scratch.store(terms.distinct())
    disclosing_terms = skew_join(terms, disclosures, ["term"]).join(
        at_risk_mentions, ["key", "entity"], "left_semi"
    )
    return disclosing_terms.groupBy("key").agg(F.collect_set("term").alias("hidden"))


def _find_candidate_rows(
    policy: RedactionPolicy, texts: pa.Array
) -> list[tuple[int, str, str]]:
    """Return (row index, text, normalized text) for rows that may contain an entity."""
    row_indices = np.arange(len(texts))
    if not policy.protected:
        row_indices = row_indices[
            pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
        ]
    candidates = texts.take(row_indices)
    return list(
        zip(
            row_indices.tolist(),
            candidates.to_pylist(),
            CodePointBatch.of(candidates, _TERM_CHARACTERS).texts(),
        )
    )


def _extract_entities(policy: RedactionPolicy, texts: pa.Array, keys: pa.Array) -> dict:
    mentions = dict.fromkeys(
        (row, entity)
        for row, text, normalized in _find_candidate_rows(policy, texts)
        for _, entity in policy.entities(text, normalized)
    )
    return {
        "key": keys.take(np.array([row for row, _ in mentions], np.int64)),
        "entity": [entity for _, entity in mentions],
    }


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode terms, returning the vocabulary and each occurrence's code and row index, in text order."""
    words, row_indices = split_words(
        pa.array(CodePointBatch.of(texts, _TERM_CHARACTERS).texts(), pa.string())
    )
    words = words.dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), row_indices


def _encode_terms_and_prefixes(
    policy: RedactionPolicy, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode each text's distinct terms and their prefixes, returning (vocabulary, codes, row indices)."""
    terms, codes, row_indices = _encode_terms(texts)
    return _with_prefixes(policy, terms, *distinct_pairs(codes, row_indices))


def _with_prefixes(
    policy: RedactionPolicy,
    terms: pa.Array,
    codes: np.ndarray,
    source_indices: np.ndarray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Append prefixes to the vocabulary and occurrence arrays. Each prefix inherits its term's source index."""
    levels = [(terms, codes, source_indices)]
    for length in policy.prefixes:
        prefixes = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
        is_longer = (pc.utf8_length(terms).to_numpy() > length)[codes]
        prefix_codes = prefixes.indices.to_numpy()[codes[is_longer]] + sum(
            len(level[0]) for level in levels
        )
        levels.append(
            (
                pc.binary_join_element_wise(prefixes.dictionary, ELLIPSIS, ""),
                prefix_codes,
                source_indices[is_longer],
            )
        )
    vocabularies, codes, source_indices = zip(*levels)
    return (
        pa.concat_arrays(vocabularies),
        np.concatenate(codes),
        np.concatenate(source_indices),
    )


def _hash_term_contexts(
    policy: RedactionPolicy, texts: pa.Array, keys: pa.Array
) -> dict:
    """Return one row per distinct term or prefix in each text, with a hash of its distinct (previous, next) word pairs.

    Hashing only one pair would let a boilerplate heading mask the varied contexts below it.
    """
    terms, codes, row_indices = _encode_terms(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, terms.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(terms),
    )[codes]
    context_hashes = np.zeros_like(hashes)
    is_same_row = row_indices[1:] == row_indices[:-1]
    context_hashes[1:] = hashes[:-1] * is_same_row * _MIXING_FACTOR
    context_hashes[:-1] ^= hashes[1:] * is_same_row

    vocabulary, codes, positions = _with_prefixes(
        policy, terms, codes, np.arange(len(codes))
    )
    row_term_pairs = row_indices[positions] << 32 | codes
    context_hashes = context_hashes[positions]
    order = np.lexsort((context_hashes, row_term_pairs))
    order = order[
        np.union1d(
            find_run_starts(row_term_pairs[order]),
            find_run_starts(context_hashes[order]),
        )
    ]
    starts = find_run_starts(row_term_pairs[order])
    row_term_pairs = row_term_pairs[order[starts]]
    context_hashes = np.add.reduceat(context_hashes[order], starts).view(np.int64)
    return {
        "key": keys.take(row_term_pairs >> 32),
        "term": vocabulary.take(row_term_pairs & 0xFFFFFFFF),
        "neighbours": context_hashes,
    }


def _count_document_frequencies(policy: RedactionPolicy, texts: pa.Array) -> dict:
    vocabulary, codes, row_indices = _encode_terms_and_prefixes(policy, texts)
    return {"term": vocabulary, "holders": holders(codes, row_indices, len(vocabulary))}


def _build_postings(policy: RedactionPolicy, texts: pa.Array, keys: pa.Array) -> dict:
    vocabulary, codes, row_indices = _encode_terms_and_prefixes(policy, texts)
    row_indices, codes = distinct_pairs(row_indices, codes)
    return {
        "term": vocabulary,
        "keys": group_into_lists(keys.take(row_indices), codes, len(vocabulary)),
    }


def _sanitize_texts(
    policy: RedactionPolicy, texts: pa.Array, hidden: pa.ListArray
) -> dict:
    """Return each row's sanitized text (null if unchanged) and the replaced spans."""
    sanitized_texts = [None] * len(texts)
    spans = [()] * len(texts)
    for row, text, normalized in _find_candidate_rows(policy, texts):
        replacements = [
            (span, f"[{span.kind.upper()}]")
            for span, _ in policy.entities(text, normalized)
        ]
        if disclosing_terms := hidden[row].as_py():
            replacements += _generalize_terms(
                policy,
                normalized,
                set(disclosing_terms),
                [span for span, _ in replacements],
            )
        if replacements:
            replacements.sort(key=lambda replacement: replacement[0].start)
            sanitized_texts[row], spans[row] = _apply_replacements(
                text, replacements
            ), [span for span, _ in replacements]
    return {"text": sanitized_texts, "spans": spans}


def _generalize_terms(
    policy: RedactionPolicy,
    normalized: str,
    disclosing_terms: Collection[str],
    entity_spans: list[Span],
) -> list[tuple[Span, str]]:
    """Map each disclosing term not fully covered by entities to its longest safe prefix, or to the redaction marker."""
    is_uncovered = np.ones(len(normalized), bool)
    for span in entity_spans:
        is_uncovered[span.start : span.end] = False
    return [
        (
            Span("term", *term.span()),
            next(
                (
                    p
                    for p in policy.generalisations(term[0])
                    if p not in disclosing_terms
                ),
                REDACTION_MARKER,
            ),
        )
        for term in _TERM.finditer(normalized)
        if term[0] in disclosing_terms and is_uncovered[term.start() : term.end()].any()
    ]


def _apply_replacements(text: str, replacements: list[tuple[Span, str]]) -> str:
    """Apply replacements, which must be sorted by start offset, skipping spans contained in an earlier one."""
    parts, cursor = [], 0
    for span, replacement in replacements:
        if span.end > cursor:
            parts += [text[cursor : span.start], replacement]
            cursor = span.end
    return "".join([*parts, text[cursor:]])

"""Text quality filtering by compression ratio: natural-language text compresses within a predictable band.

Repetitive text falls below the band of Zstandard ratios, and encoded or random data falls above it. Each text is
checked as a whole against the bounds for its length, and in fixed-size chunks to catch junk that the overall ratio
would hide. This takes one pass with no shuffle. The default bands accept any kind of prose. An optional fitting pass
narrows them to a specific corpus, which also catches text that is padded with symbols or split into lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import flatten_lists, split_words, find_run_starts
from starmart.llm.texts import valid_text_or_empty
from starmart.llm.workers import compute_columns

Bands = tuple[tuple[float, float, float], ...]

SYMBOLS = b"#*$%&|<>"

# (UTF-8 bytes, min ratio, max ratio), where ratio is compressed / raw size at level 3. Short texts compress poorly due
# to frame overhead and an empty history window. The lower bounds allow for scripts with multi-byte characters.
PROSE_BANDS = (
    (32, 0.60, 1.50),
    (128, 0.42, 1.05),
    (256, 0.36, 0.88),
    (512, 0.32, 0.78),
    (1 << 10, 0.28, 0.72),
    (1 << 11, 0.25, 0.66),
    (1 << 12, 0.22, 0.62),
    (1 << 14, 0.18, 0.57),
    (1 << 16, 0.15, 0.55),
)

_COMPRESSION_LEVEL = 3
# Histogram resolution: bins per doubling of length and per unit of log ratio.
_LENGTH_STEPS, _RATIO_STEPS = 4, 500
_MIN_TEXTS_PER_BIN = 20
_NEIGHBOURING_BINS = 5
_MIN_TOLERANCE = 0.08
_MAD_TO_DEVIATION = 1.4826
_WINDOW_WORDS = 3
_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, odd_chunks double, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Bounds are interpolated between the lengths in ``bands`` and clamped outside that range.

    ``fitted_bands`` tighten the whole-text bounds at every length. Between and beyond the fitted lengths, they
    follow the slope of the midpoint of ``bands``.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    bands: Bands = PROSE_BANDS
    fitted_bands: Bands = ()
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.3

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for whole texts of the given byte sizes."""
        lower, upper = _interpolate_bands(self.bands, sizes)
        if not self.fitted_bands:
            return lower, upper
        relative_bands = tuple(
            (size, *np.divide(bounds, _band_midpoints(self.bands, size)))
            for size, *bounds in self.fitted_bands
        )
        fitted_bounds = np.multiply(
            _interpolate_bands(relative_bands, sizes),
            _band_midpoints(self.bands, sizes),
        )
        return np.maximum(lower, fitted_bounds[0]), np.minimum(upper, fitted_bounds[1])


def fit_bands(
    documents: DataFrame, rules: QualityRules = QualityRules(), num_stddevs: float = 4.5
) -> QualityRules:
    """Return ``rules`` with bands reaching ``num_stddevs`` robust standard deviations below each length's median ratio.

    The bands extend twice as far above the median, since unusually varied text is not a defect. The fit uses a single
    histogram of all texts within the default bands. Sparse length bins are merged with the following ones. The
    default bands are left unchanged only if the table has fewer than 20 such texts in total.
    """
    ratio = compute_columns(
        documents.sparkSession,
        _compute_compression_ratios,
        "ratio double",
        valid_text_or_empty(),
    )["ratio"]
    length_bin = F.round(
        F.log2(F.greatest(F.octet_length(valid_text_or_empty()), F.lit(1)))
        * _LENGTH_STEPS
    )
    binned_df = documents.select(
        length_bin.alias("length"), F.round(F.log(ratio) * _RATIO_STEPS).alias("ratio")
    )
    histogram = np.array(
        binned_df.groupBy("length", "ratio").count().collect()
    ).reshape(-1, 3)
    return replace(
        rules, fitted_bands=_bands_from_histogram(histogram, rules.bands, num_stddevs)
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and, for rejected documents, the first failed rule as ``reason``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any trigram that occurs more than once. ``base_failed`` marks texts with too
    few words or too many repeated words. Other texts are kept if ``ratio`` is within the band and ``odd_chunks``, the
    fraction of chunks outside their band, is within its limit. Values exactly at a threshold pass.

    Null or empty texts have no words and a ratio of 1, and fail. Each row is evaluated independently on its full text.
    """
    return documents.withColumns(
        compute_columns(
            documents.sparkSession,
            partial(_apply_quality_rules, rules),
            _SCHEMA,
            valid_text_or_empty(),
        )
    )


def _interpolate_bands(bands: Bands, sizes: np.ndarray | float) -> list[np.ndarray]:
    lengths, *bounds = np.array(bands).T
    return [
        np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), bound)
        for bound in bounds
    ]


def _band_midpoints(bands: Bands, sizes: np.ndarray | float) -> np.ndarray:
    return np.mean(_interpolate_bands(bands, sizes), axis=0)


def _bands_from_histogram(
    histogram: np.ndarray, base_bands: Bands, num_stddevs: float
) -> Bands:
    """Fit bands to histogram rows of (length bin, ratio bin, text count)."""
    sizes = np.exp2(histogram[:, 0] / _LENGTH_STEPS)
    log_ratios = histogram[:, 1] / _RATIO_STEPS
    counts = histogram[:, 2]
    lower, upper = np.log(_interpolate_bands(base_bands, sizes))
    counts = counts * (lower <= log_ratios) * (log_ratios <= upper)
    # Normalize by the base band's midpoint so that ratios at different lengths can be compared and pooled.
    log_ratios = log_ratios - np.log(_band_midpoints(base_bands, sizes))
    bin_stats = []
    for mask in _merge_sparse_bins(sizes, counts):
        median = partial(
            np.quantile, q=0.5, weights=counts[mask], method="inverted_cdf"
        )
        centre = median(log_ratios[mask])
        bin_stats.append(
            (
                float(median(sizes[mask])),
                centre,
                _MAD_TO_DEVIATION * median(np.abs(log_ratios[mask] - centre)),
            )
        )

    # A large group of duplicates can dominate its bin, so smooth with the median of the five nearest bins.
    bands = []
    for index, (size, _, _) in enumerate(bin_stats):
        start = max(
            min(index - _NEIGHBOURING_BINS // 2, len(bin_stats) - _NEIGHBOURING_BINS), 0
        )
        _, centre, stddev = np.median(
            bin_stats[start : start + _NEIGHBOURING_BINS], axis=0
        ).tolist()
        centre += math.log(_band_midpoints(base_bands, size))
        tolerance = max(num_stddevs * stddev, _MIN_TOLERANCE)
        bands.append(
            (size, math.exp(centre - tolerance), math.exp(centre + 2 * tolerance))
        )
    return tuple(bands)


def _merge_sparse_bins(sizes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return masks that group consecutive lengths into bins with enough texts. Any remainder joins the last bin."""
    bin_masks, mask = [], np.zeros(len(sizes), bool)
    for size in np.unique(sizes):
        mask |= sizes == size
        if counts[mask].sum() >= _MIN_TEXTS_PER_BIN:
            bin_masks.append(mask)
            mask = np.zeros(len(sizes), bool)
    if bin_masks:
        bin_masks[-1] |= mask
    return bin_masks


def _apply_quality_rules(rules: QualityRules, texts: pa.Array) -> dict:
    contents = texts.cast(pa.binary()).to_pylist()
    counts = {
        **_compute_word_stats(texts),
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": _count_duplicate_lines(texts),
    }
    ratios = _compute_compression_ratios(texts)["ratio"]
    outlier_fractions = _compute_outlier_chunk_ratios(contents, rules)
    lower, upper = rules.limits(pc.binary_length(texts).to_numpy())
    violations = {
        "few_words": counts["n_words"] < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeated_percent * counts["n_words"],
        "repetitive": ratios < lower,
        "incompressible": ratios > upper,
        "odd_chunks": outlier_fractions > rules.max_odd_chunks,
    }
    violation_matrix = np.stack(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return {
        **counts,
        "base_failed": violations["few_words"] | violations["repeated_words"],
        "kept": passed,
        "ratio": ratios,
        "odd_chunks": outlier_fractions,
        "reason": pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
    }


def _create_compressor() -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False
    ).compress


def _compute_compression_ratios(texts: pa.Array) -> dict:
    compress = _create_compressor()
    contents = texts.cast(pa.binary()).to_pylist()
    return {
        "ratio": np.array(
            [
                len(compress(content)) / len(content) if content else 1.0
                for content in contents
            ]
        )
    }


def _compute_outlier_chunk_ratios(
    contents: list[bytes], rules: QualityRules
) -> np.ndarray:
    """Return each text's fraction of chunks outside the band. The last two chunks overlap to keep sizes equal."""
    compress = _create_compressor()
    chunk_size = rules.chunk_bytes
    fractions = np.zeros(len(contents))
    lower, upper = (
        float(bound) * chunk_size
        for bound in _interpolate_bands(rules.bands, chunk_size)
    )
    for row, content in enumerate(contents):
        if len(content) > chunk_size:
            starts = [
                *range(0, len(content) - chunk_size, chunk_size),
                len(content) - chunk_size,
            ]
            num_outliers = sum(
                not lower <= len(compress(content[start : start + chunk_size])) <= upper
                for start in starts
            )
            fractions[row] = num_outliers / len(starts)
    return fractions


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_indices = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)

    # Pack each n-gram's row index and word ids into a base-``vocab_size`` key. Renumber keys before they overflow.
    starts = np.flatnonzero(
        row_indices[: 1 - _WINDOW_WORDS] == row_indices[_WINDOW_WORDS - 1 :]
    )
    keys = row_indices[starts]
    for offset in range(_WINDOW_WORDS):
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + word_ids[starts + offset]
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False), None]
        + np.arange(_WINDOW_WORDS)
    ] = True

    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "word_chars": np.bincount(
            row_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64),
        "n_repeat_words": np.bincount(row_indices[is_repeated], minlength=len(texts)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, row_indices = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        (row_indices * len(lines) + lines.dictionary_encode().indices.to_numpy())[
            has_word
        ]
    )
    return np.bincount(
        np.delete(keys, find_run_starts(keys)) // max(len(lines), 1),
        minlength=len(texts),
    )

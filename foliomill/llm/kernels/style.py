"""Stylistic text features: character class frequencies, word frequencies and repetition."""

import numpy as np
import pyarrow as pa

from foliomill.llm.kernels import arrays, words

_WORD_BUCKETS = 256
_N_SHAPE_FEATURES = 6


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: lowercase, uppercase, digit, control, and one per ASCII symbol."""

    def get_representative(byte: int) -> str:
        character = chr(byte)
        if byte > 127 or character.islower():
            return "a"
        if character.isalnum():
            return "A" if character.isupper() else "0"
        return character if character.isprintable() or character in "\t\n" else "\0"

    return np.unique(
        [ord(get_representative(byte)) for byte in range(256)], return_inverse=True
    )[1]


_BYTE_TO_CLASS = _build_byte_classes().astype(np.uint8)
_N_CLASSES = int(_BYTE_TO_CLASS.max()) + 1
N_FEATURES = _N_CLASSES + _WORD_BUCKETS + _N_SHAPE_FEATURES


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` roughly unit-scale features per text. Nulls are treated as empty."""
    parts = [
        _extract_slice_features(texts[rows]) for rows in arrays.iter_text_slices(texts)
    ]
    return np.vstack([np.zeros((0, N_FEATURES)), *parts])


def feature_lists(texts: pa.Array) -> pa.Array:
    """Return the output of ``extract_features`` as an Arrow list array."""
    offsets = np.arange(len(texts) + 1) * N_FEATURES
    return arrays.to_list_array(
        extract_features(texts).astype(np.float32).ravel(), offsets
    )


def strengths(texts: pa.Array, weights: tuple[float, ...]) -> pa.Array:
    """Return the weighted sum of each text's features."""
    return pa.array((extract_features(texts) * np.array(weights)).sum(axis=1))


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    tokens = words.hash_whitespace_tokens(texts)
    shingles = words.hash_shingles(tokens, 3)
    n_words = np.diff(tokens.offsets)
    n_shingles = np.diff(shingles.offsets)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    is_repeat = ~arrays.run_start_mask(
        tokens.values, arrays.offsets_to_segment_ids(tokens.offsets)
    )
    shape_features = [
        np.log1p(n_words) / 10,
        1 / np.sqrt(1 + n_words),
        np.log1p(safe_divide(np.diff(offsets), n_words)) / 2,
        safe_divide(n_words - np.diff(words.distinct(tokens).offsets), n_words),
        safe_divide(n_shingles - np.diff(words.distinct(shingles).offsets), n_shingles),
        safe_divide(arrays.segment_sums(is_repeat, tokens.offsets), n_words),
    ]
    word_buckets = (tokens.values % np.uint64(_WORD_BUCKETS)).astype(np.uint8)
    return np.column_stack(
        [
            _sqrt_class_frequencies(_BYTE_TO_CLASS.take(data), offsets, _N_CLASSES),
            _sqrt_class_frequencies(word_buckets, tokens.offsets, _WORD_BUCKETS),
            *shape_features,
        ]
    )


def _sqrt_class_frequencies(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the square root of each segment's class frequencies, which upweights rare classes."""
    n_rows = len(offsets) - 1
    flat_indices = arrays.offsets_to_segment_ids(offsets) * n_classes + classes
    counts = np.bincount(flat_indices, minlength=n_rows * n_classes)
    return np.sqrt(
        counts.reshape(n_rows, n_classes) / np.maximum(np.diff(offsets), 1)[:, None]
    )

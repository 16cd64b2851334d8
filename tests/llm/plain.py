"""Slow, simple reference implementations used to verify the operators."""

import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(
    shingle_sets: set[frozenset], threshold: Fraction
) -> set[frozenset]:
    """Return all pairs of sets that share a shingle and have Jaccard similarity >= ``threshold``."""
    sets = list(shingle_sets)
    inverted_index = defaultdict(list)
    for set_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(set_id)
    candidates = {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }
    overlaps = ((sets[a], sets[b], len(sets[a] & sets[b])) for a, b in candidates)
    return {
        frozenset((a, b))
        for a, b, n in overlaps
        if n >= threshold * (len(a) + len(b) - n)
    }


def components(
    texts: dict[int, str | None], threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list[tuple[int, int, int]]:
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    clusters = {shingles: {shingles} for shingles in sets.values()}
    for a, b in find_similar_pairs(set(clusters), threshold):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for doc_id in sorted(sets):
        min_doc_ids.setdefault(id(clusters[sets[doc_id]]), doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min_doc_ids[id(clusters[shingles])] if shingles else doc_id,
        )
        for doc_id, shingles in sets.items()
    ]


def min_passage_edit_distance(item: list[str], text: list[str]) -> int:
    """Return the minimum word-level edit distance between ``item`` and any passage of ``text``."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )

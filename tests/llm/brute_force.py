"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in runs)]


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return set(windows(words, min(width, len(words)))) if words else set()


def near_duplicates(texts: dict, threshold_percent: int = 75) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return [
        (key, len(shingles[key]), component_ids[key], key == component_ids[key])
        for key in sorted(texts)
    ]


def find_repeated_byte_spans(
    texts: dict, width: int
) -> dict[int, list[tuple[int, int]]]:
    ngrams_by_doc = {
        doc_id: windows((text or "").encode(), width) for doc_id, text in texts.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc_id: _merge_windows_into_spans(
            [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1], width
        )
        for doc_id, ngrams in ngrams_by_doc.items()
    }


def find_previously_seen_spans(
    sequences: dict, width: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(sequences):
        ngrams = windows(sequences[doc_id], width)
        spans[doc_id] = _merge_windows_into_spans(
            [start for start, ngram in enumerate(ngrams) if ngram in seen], width
        )
        seen.update(ngrams)
    return spans


def find_repeated_passages(texts: dict, width: int) -> dict[int, list[tuple[int, int]]]:
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    return find_previously_seen_spans(words_by_doc, width)


def compute_contamination(
    texts: dict, benchmark_items: list[tuple], width: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    rows = []
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return rows


def count_best_fit_decreasing_sequences(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def _merge_windows_into_spans(starts: list[int], width: int) -> list[tuple[int, int]]:
    spans = [
        (start, end + width - 1) for start, end in find_contiguous_spans(set(starts))
    ]
    return find_contiguous_spans(
        {position for start, end in spans for position in range(start, end)}
    )

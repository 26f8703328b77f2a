"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations


def find_near_duplicates(rows, shingle_size):
    """Return (doc_id, n_shingles, component_id, kept) for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b]) if labels[a] != labels[b] else 0
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def deduplicate_lines(texts, min_lines, long_line_chars, min_copies):
    """Remove repeated lines using a sliding window and a set of all windows seen so far."""
    line_counts = Counter(line.strip() for text in texts for line in text.split("\n"))
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        duplicate_indices = set()
        for index, (_, line) in enumerate(non_blank):
            is_long_or_frequent = (
                len(line) >= long_line_chars or line_counts[line] >= min_copies
            )
            for window_size in {min_lines, 1 if is_long_or_frequent else min_lines}:
                window = tuple(
                    line for _, line in non_blank[index : index + window_size]
                )
                if len(window) == window_size:
                    if window in seen:
                        duplicate_indices.update(range(index, index + window_size))
                    seen.add(window)
        removed_line_nos = {non_blank[index][0] for index in duplicate_indices}
        for index in duplicate_indices & {index - 1 for index in duplicate_indices}:
            removed_line_nos.update(range(non_blank[index][0], non_blank[index + 1][0]))
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        ]
        results.append(("\n".join(retained_lines), len(removed_line_nos)))
    return results


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_benchmark_matches(
    text, items, get_ngram_size=lambda n_words: min(n_words, 10)
):
    """Return the word positions in ``text`` covered by benchmark n-grams, and the matching item ids."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = get_ngram_size(len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(str(item_id))
    return hit_positions, sorted(matched_ids)


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def rule_spans(text):
    """Return (kind, start, end) for each PII span matched by the deterministic rules."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])

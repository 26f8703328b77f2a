"""Cheap, noisy toxicity labeling functions: lexicons, regexes, and lexicons induced from labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    segment_ids,
    apply_arrow_kernel,
    concat_ranges,
)
from kentro.llm.tables import store

STEM_BYTES = range(4, 9)

# Counts per distinct ballot are collected to the driver, and 20 voters allow about a million.
MAX_VOTERS = 20

# A long text contains almost any word, so matches must make up at least this fraction of its words.
_MIN_TERM_SHARE = 1 / 500
_MAX_WORDS_COUNTED = 5
_MAX_CANDIDATES = 2_000


@dataclass(frozen=True)
class Lexicon:
    """Voter that fires if at least ``min_hits`` words, and ``min_share`` of all words, match a term.

    A term is a word, or a stem of 4 to 8 bytes followed by ``*``. Matching words can be
    hash-partitioned across ``n_parts`` lexicons, in which case this one counts only those in
    partition ``part``.
    """

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = _MIN_TERM_SHARE
    part: int = 0
    n_parts: int = 1


@dataclass(frozen=True)
class Pattern:
    """Voter that fires if an RE2 expression matches anywhere in the text."""

    name: str
    expression: str


Voter = Lexicon | Pattern

# Common English abusive terms by category. Other terms come from `induce_lexicons` or the caller.
_ENGLISH_ABUSE = {
    "insults": "idiot* moron* imbecil* stupid* dumb dumbass cretin* loser* jerk fool fools",
    "contempt": "pathetic worthless disgusting useless vile despicable ugly filthy repulsive",
    "dehumanizing": "scum* trash garbage vermin filth subhuman parasites cockroaches pigs",
    "profanity": "fuck* shit* bullshit bitch* bastard* asshole* cunt* dickhead* whore* slut*",
}
ENGLISH_VOTERS = (
    *(Lexicon(name, tuple(terms.split())) for name, terms in _ENGLISH_ABUSE.items()),
    Pattern(
        "name-calling", r"(?i)\byou(?: are|'re) (?:such |nothing but |just )an? \w"
    ),
    Pattern(
        "threats", r"(?i)\b(?:i(?: will|'ll) (?:kill|hurt|destroy) you|kill yourself)\b"
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    ),
    Pattern("masked words", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"),
    Pattern("shouting", r"(?:\b[A-Z]{3,}[ ,.!?]+){5}"),
)


def find_terms(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words of the texts, plus the word index and length of each term.

    Whole words come first, each including its trailing space, followed by their stems.
    """
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    stem_word_idx = [np.flatnonzero(words.lengths >= size) for size in STEM_BYTES]
    stem_lengths = np.repeat(STEM_BYTES, [len(indices) for indices in stem_word_idx])
    word_idx = np.concatenate([np.arange(len(words.starts)), *stem_word_idx])
    return words, word_idx, np.concatenate([words.lengths + 1, stem_lengths])


class VoterEnsemble:
    """Voters evaluated together. A *ballot* is a bitmask with bit ``n`` set if voter ``n`` fired."""

    def __init__(self, voters: Sequence[Voter]) -> None:
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"A panel has 1 to {MAX_VOTERS} voters, induced ones included"
            )
        self.voters, term_masks = tuple(voters), {}
        for bit, voter in enumerate(voters):
            for term in voter.terms if isinstance(voter, Lexicon) else ():
                key = _hash_term(term)
                term_masks[key] = term_masks.get(key, 0) | 1 << bit
        self._terms = pd.Index(np.array(list(term_masks), np.uint64))
        self._listings = np.array(list(term_masks.values()), np.int64)

    def ballots(self, texts: pa.Array) -> np.ndarray:
        words, word_idx, lengths = find_terms(texts)
        hashes = words.hash_ranges(words.starts[word_idx], lengths)
        term_idx = self._terms.get_indexer(hashes)
        matched = np.flatnonzero(term_idx >= 0)
        word_masks = np.zeros(len(words.starts), np.int64)
        np.bitwise_or.at(
            word_masks, word_idx[matched], self._listings[term_idx[matched]]
        )
        hits = np.flatnonzero(word_masks)
        n_words = np.diff(words.bounds)
        rows = words.bounds.searchsorted(hits, "right") - 1
        ballots = np.zeros(len(texts), np.int64)
        for bit, voter in enumerate(self.voters):
            if isinstance(voter, Pattern):
                fired = np.asarray(pc.match_substring_regex(texts, voter.expression))
            else:
                in_lexicon = (word_masks[hits] >> bit & 1 == 1) & (
                    hashes[hits] % voter.n_parts == voter.part
                )
                n_hits = np.bincount(rows[in_lexicon], minlength=len(texts))
                fired = n_hits >= np.maximum(voter.min_hits, voter.min_share * n_words)
            ballots[fired] |= 1 << bit
        return ballots

    def votes(self, ballots: np.ndarray) -> np.ndarray:
        """Unpack ballots into a 0/1 matrix with one column per voter."""
        ballot_bytes = ballots.astype("<u4").view(np.uint8).reshape(-1, 4)
        return np.unpackbits(
            ballot_bytes, axis=1, count=len(self.voters), bitorder="little"
        )


def _hash_term(term: str) -> int:
    words = find_terms(pa.array([term]))[0]
    is_stem = term.endswith("*")
    if len(words.starts) != 1 or is_stem and words.lengths[0] not in STEM_BYTES:
        raise ValueError(f"{term!r} is neither one word nor a stem of 4 to 8 bytes")
    return int(words.hash_ranges(words.starts, words.lengths + (not is_stem))[0])


def induce_lexicons(
    labeled: DataFrame,
    n_lexicons: int = 6,
    min_evidence: float = 10.0,
    min_precision: float = 0.6,
) -> list[Lexicon]:
    """Find terms that predict ``label`` 1 in a bounded sample and build hash-partitioned lexicons.

    Each text is weighted by its number of distinct words matching the term, capped at five. A term
    needs a weighted precision of at least ``min_precision`` and a log-likelihood ratio of at least
    ``min_evidence`` against the base rate. Terms are selected greedily, strongest first. Each must
    occur in three toxic texts covered by fewer than two selected terms, so duplicates of one toxic
    text cannot contribute all of its words. An additional voter counts hits across all partitions.
    """
    terms, coverage = [], Counter()
    for row in _find_discriminative_terms(labeled, min_evidence, min_precision):
        is_new = not any(
            row.term.startswith(term) or term.startswith(row.term) for term in terms
        )
        if is_new and sum(coverage[text_id] < 2 for text_id in row.toxic_texts) >= 3:
            terms.append(row.term)
            coverage.update(row.toxic_texts)
    terms = tuple(term.strip() if term.endswith(" ") else f"{term}*" for term in terms)
    min_share = _MIN_TERM_SHARE / 2
    lexicons = [
        Lexicon(f"induced {n}", terms, 1, min_share, n, n_lexicons)
        for n in range(n_lexicons)
    ]
    return (
        [*lexicons, Lexicon("induced, dense", terms, 3, 4 * _MIN_TERM_SHARE)]
        if terms
        else []
    )


def _count_frequent_terms(texts: pa.Array) -> dict:
    """Count distinct matching words per text and term, dropping terms below ``_MIN_TERM_SHARE``."""
    words, word_idx, lengths = find_terms(texts)
    rows = segment_ids(words.bounds)[word_idx]
    hashes = words.hash_ranges(words.starts[word_idx], lengths)
    row_term_keys = hashes >> np.uint64(16) | (rows << 48).view(np.uint64)
    is_first = np.zeros(len(words.starts), bool)
    is_first[np.unique(row_term_keys[: len(is_first)], return_index=True)[1]] = True
    term_idx = np.flatnonzero(is_first[word_idx])
    _, first_idx, counts = np.unique(
        row_term_keys[term_idx], return_index=True, return_counts=True
    )
    rows, starts, lengths = (
        x[term_idx[first_idx]] for x in (rows, words.starts[word_idx], lengths)
    )
    data = np.frombuffer(words.data, np.uint8)
    on_char_boundary = data[starts + lengths] >> 6 != 2
    mask = on_char_boundary & (counts >= _MIN_TERM_SHARE * np.diff(words.bounds)[rows])
    terms = to_binary_array(
        data[concat_ranges(starts[mask], lengths[mask])],
        lengths_to_bounds(lengths[mask]),
    )
    term_counts = pa.StructArray.from_arrays(
        [terms.cast(pa.string()), counts[mask]], ["term", "n_words"]
    )
    return {
        "terms": to_list_array(
            term_counts, rows[mask].searchsorted(np.arange(len(texts) + 1))
        )
    }


def _find_discriminative_terms(
    labeled: DataFrame, min_evidence: float, min_precision: float
) -> list:
    """Return the top candidate terms by descending evidence, with the toxic texts containing each."""
    sample = store(labeled.select("draw", "label", "text")).rows
    base_rate = sample.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    schema = "terms array<struct<term: string, n_words: bigint>>"
    terms = F.inline(
        apply_arrow_kernel(_count_frequent_terms, schema, F.col("text"))["terms"]
    )
    weight = F.least("n_words", F.lit(_MAX_WORDS_COUNTED))
    precision = (F.sum(weight * F.col("label")) / F.sum(weight)).alias("precision")
    term_stats = (
        sample.select("label", terms)
        .groupBy("term")
        .agg(F.sum(weight).alias("n"), precision)
    )
    p_pos = F.col("precision")
    p_neg = 1 - F.col("precision")
    divergence = p_pos * F.log(p_pos / base_rate) + F.nvl(
        p_neg * F.log(p_neg / (1 - base_rate)), p_neg
    )
    top_terms = (
        term_stats.withColumn("evidence", F.col("n") * divergence)
        .where(
            (p_pos >= max(min_precision, base_rate))
            & (F.col("evidence") >= min_evidence)
        )
        .orderBy(F.desc("evidence"), F.desc("term"))
        .limit(_MAX_CANDIDATES)
    )
    toxic_text_terms = sample.where("label = 1").select("draw", terms)
    by_term = toxic_text_terms.join(F.broadcast(top_terms), "term").groupBy(
        "evidence", "term"
    )
    return sorted(
        by_term.agg(F.collect_list("draw").alias("toxic_texts")).collect(), reverse=True
    )

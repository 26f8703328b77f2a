"""Exact sampling from the lattice of all SentencePiece segmentations of a text.

Forward filtering sums the weights of all paths to each position. Backward sampling then draws
pieces from last to first, each with its exact conditional probability (Kudo, "Subword
Regularization", ACL 2018). Pieces never cross word boundaries, so the forward pass runs once per
distinct word, and each occurrence is sampled independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kentro.llm.batches import (
    GOLDEN_GAMMA,
    SPACE,
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    mix64,
    concat_ranges,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Words are processed in lockstep, so longer runs without a space are split into words of this size.
_MAX_WORD_BYTES = 2048


@dataclass(frozen=True)
class Lattice:
    """A model's vocabulary as a right-to-left UTF-8 trie, with space markers replaced by spaces.

    ``shorter`` maps each piece to the longest piece that is a proper suffix of it. ``byte_pieces``
    holds the ``<0xNN>`` fallback pieces for out-of-vocabulary characters. A literal space marker in
    the input also uses byte fallback, so it is preserved on decoding.
    """

    surfaces: pa.Array
    sizes: np.ndarray
    log_probabilities: np.ndarray
    shorter: np.ndarray
    byte_pieces: np.ndarray
    moves: pd.Index
    piece_at: np.ndarray
    prefix: bytes

    @classmethod
    def of(cls, model_proto: bytes) -> Lattice:
        """Load a serialized model, which must have byte fallback and no pieces that span words."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        surfaces, vocab, byte_pieces = [], {}, {}
        for piece in range(len(processor)):
            token = processor.id_to_piece(piece)
            if processor.is_byte(piece):
                surfaces.append(bytes.fromhex(token[3:5]))
                byte_pieces[surfaces[-1][0]] = piece
            elif processor.is_control(piece) or processor.is_unknown(piece):
                surfaces.append(b"")
            else:
                surfaces.append(token.replace(SPACE_MARK, " ").encode())
                vocab[surfaces[-1]] = piece
        if len(byte_pieces) < 256 or any(
            b" " in surface.lstrip(b" ") for surface in vocab
        ):
            raise ValueError(
                "The model needs byte fallback, and pieces that stay within a word"
            )
        alphabet = {text for surface in vocab if len(text := surface.decode()) == 1}
        vocab = {
            s: piece for s, piece in vocab.items() if alphabet.issuperset(s.decode())
        }

        def find_longest_suffix(surface: bytes) -> int:
            suffix_ids = (
                vocab.get(surface[start:], -1) for start in range(1, len(surface))
            )
            return next((piece for piece in suffix_ids if piece >= 0), -1)

        suffixes = sorted(
            {surface[start:] for surface in vocab for start in range(len(surface))}
        )
        nodes = {suffix: node for node, suffix in enumerate([b"", *suffixes])}
        return cls(
            pa.array(surfaces, pa.binary()),
            np.array([len(surface) for surface in surfaces]),
            _log_probabilities(processor),
            np.array([find_longest_suffix(surface) for surface in surfaces]),
            np.array([byte_pieces[byte] for byte in range(256)]),
            pd.Index([nodes[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]),
            np.array([vocab.get(suffix, -1) for suffix in nodes]),
            (
                b" "
                if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK)
                else b""
            ),
        )

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, smoothing: float
    ) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability ** ``smoothing``."""
        texts = texts.cast(pa.binary())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        data, bounds = flatten_bytes(pc.if_else(pc.equal(texts, b""), texts, prefixed))
        splits = _find_word_boundaries(data, bounds)
        words = to_binary_array(data, splits).dictionary_encode()
        word_bytes, word_bounds = flatten_bytes(words.dictionary)
        # Positions lie between bytes, so each distinct word needs an extra one for its start.
        starts = word_bounds[:-1] + np.arange(len(word_bounds) - 1)
        lengths = np.diff(word_bounds)
        prev_bytes = np.insert(word_bytes.astype(np.int16), word_bounds[:-1], -1)
        longest = self._longest_pieces(prev_bytes)
        log_weights = smoothing * self.log_probabilities
        log_alpha = self._filter_forward(longest, log_weights, starts, lengths)

        text_bounds = splits.searchsorted(bounds)
        word_ids = words.indices.to_numpy()
        counts = np.diff(text_bounds)
        word_indices = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
        rng_states = mix64(
            np.repeat(seeds.view(np.uint64), counts) + word_indices * GOLDEN_GAMMA
        )
        ends = (starts + lengths)[word_ids]
        pieces, piece_bounds = self._sample_backward(
            longest, log_weights, log_alpha, ends, rng_states
        )
        return to_list_array(pieces, piece_bounds[text_bounds])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes, skipping null and unknown ids."""
        pieces = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(pieces, 0), pc.less(pieces, len(self.surfaces))
        )
        data, offsets = flatten_bytes(
            self.surfaces.take(pc.if_else(is_valid, pieces, None))
        )
        decoded = to_binary_array(
            data,
            offsets[lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())],
        )
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded)

    def _longest_pieces(self, prev_bytes: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each position, given its preceding byte (-1 if none)."""
        longest = np.full(len(prev_bytes), -1)
        is_mid_char = np.append(prev_bytes[1:] >> 6 == 2, False)
        ends = char_ends = np.flatnonzero((prev_bytes >= 0) & ~is_mid_char)
        nodes, depth = np.zeros(len(ends), np.int64), 0
        while len(ends):
            nodes = self.moves.get_indexer(nodes * 256 + prev_bytes[ends - depth]) + 1
            matches = np.flatnonzero(self.piece_at[nodes] >= 0)
            longest[ends[matches]] = self.piece_at[nodes[matches]]
            depth += 1
            active = np.flatnonzero((nodes > 0) & (prev_bytes[ends - depth] >= 0))
            ends, nodes = ends[active], nodes[active]
        ends = char_ends[longest[char_ends] < 0]
        while len(ends):
            longest[ends] = self.byte_pieces[prev_bytes[ends]]
            ends = ends[is_mid_char[ends - 1]] - 1
        return longest

    def _filter_forward(
        self,
        longest: np.ndarray,
        log_weights: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the log total weight of all paths from the start of a word to each position."""
        log_alpha = np.zeros(len(longest))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero(lengths >= step)
            starts, lengths = starts[active], lengths[active]
            positions = starts + step
            positions = positions[longest[positions] >= 0]
            pieces = longest[positions]
            log_alpha[positions] = (
                log_alpha[positions - self.sizes[pieces]] + log_weights[pieces]
            )
            while len(remaining := np.flatnonzero(self.shorter[pieces] >= 0)):
                positions = positions[remaining]
                pieces = self.shorter[pieces[remaining]]
                path_scores = (
                    log_alpha[positions - self.sizes[pieces]] + log_weights[pieces]
                )
                log_alpha[positions] = np.logaddexp(log_alpha[positions], path_scores)
        return log_alpha

    def _sample_backward(
        self,
        longest: np.ndarray,
        log_weights: np.ndarray,
        log_alpha: np.ndarray,
        positions: np.ndarray,
        rng_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample pieces for the words ending at ``positions``. Return ids and per-word offsets."""

        def conditional_prob(piece: np.ndarray, end: np.ndarray) -> np.ndarray:
            return np.exp(
                log_alpha[end - self.sizes[piece]] + log_weights[piece] - log_alpha[end]
            )

        ends = np.flatnonzero(longest >= 0)
        longest_probs = np.zeros(len(longest))
        longest_probs[ends] = conditional_prob(longest[ends], ends)
        words = np.arange(len(positions))
        counts = np.zeros(len(positions), np.int64)
        steps = []
        while len(positions):
            rng_states = rng_states + GOLDEN_GAMMA
            pieces = longest[positions]
            # Inverse CDF sampling over the candidate pieces, from longest to shortest.
            residual = (
                mix64(rng_states) >> np.uint64(11)
            ) * 2.0**-53 - longest_probs[positions]
            pending = np.flatnonzero(residual >= 0)
            while len(pending := pending[self.shorter[pieces[pending]] >= 0]):
                pieces[pending] = self.shorter[pieces[pending]]
                residual[pending] -= conditional_prob(
                    pieces[pending], positions[pending]
                )
                pending = pending[residual[pending] >= 0]
            steps.append((words, pieces))
            counts[words] = len(steps)
            positions = positions - self.sizes[pieces]
            active = np.flatnonzero(longest[positions] >= 0)
            positions = positions[active]
            words = words[active]
            rng_states = rng_states[active]
        bounds = lengths_to_bounds(counts)
        sampled = np.empty(bounds[-1], np.int32)
        for offset_from_end, (words, pieces) in enumerate(steps, 1):
            sampled[bounds[words + 1] - offset_from_end] = pieces
        return sampled, bounds


def _log_probabilities(processor: SentencePieceProcessor) -> np.ndarray:
    """Return unigram scores as is. BPE scores are ranks, so use Zipf log-probabilities instead."""
    scores = np.array([processor.get_score(piece) for piece in range(len(processor))])
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find where texts and runs of spaces start. Split oversized words on character boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(splits) > _MAX_WORD_BYTES)
    if not len(oversized):
        return splits
    extra_splits = np.concatenate(
        [np.arange(splits[i], splits[i + 1], _MAX_WORD_BYTES) for i in oversized]
    )
    while (is_mid_char := data[extra_splits] >> 6 == 2).any():
        extra_splits -= is_mid_char
    return np.union1d(splits, extra_splits)

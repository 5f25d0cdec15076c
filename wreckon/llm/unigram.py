"""Count the tokens a unigram tokenizer produces for a text, without materializing them."""

import heapq
import math
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wreckon.llm.arrays import lengths_to_offsets, pack, unpack

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

SEGMENT_CACHE_SIZE = 1 << 18
MAX_CACHED_LENGTH = 32


class UnigramVocabulary(NamedTuple):
    """Piece scores and the serialized SentencePiece model used for text normalization."""

    scores: dict[str, float]
    byte_fallback: bool
    model: bytes


def parse_vocabulary(model: bytes) -> UnigramVocabulary:
    """Load a SentencePiece model's normal pieces. Control and byte pieces never match text."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in reserved_checks)
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    return UnigramVocabulary(scores, any(map(processor.is_byte, ids)), model)


class TokenCounter:
    """Count tokens with a Viterbi search that tracks scores and counts instead of backpointers.

    Each text is first split at boundaries that no piece can span. The segments are mostly words,
    and each distinct segment is searched once.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        self._normalizer = SentencePieceProcessor(model_proto=vocabulary.model)
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        unescaped_pieces = (
            piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in vocabulary.scores
        )
        scores = dict(zip(unescaped_pieces, vocabulary.scores.values()))
        self._letters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._may_cut = _build_boundary_table(list(scores), self._letters)
        self._remembered_count = lru_cache(SEGMENT_CACHE_SIZE)(self._count)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._normalizer.normalize, texts.to_pylist()), pa.string()
        )
        data, offsets = unpack(
            pc.replace_substring(normalized, WORD_BOUNDARY_MARKER, " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        segments = pack(data, starts).dictionary_encode()
        counts = [
            (self._remembered_count if len(text) <= MAX_CACHED_LENGTH else self._count)(
                text
            )
            for text in segments.dictionary.cast(pa.string()).to_numpy(
                zero_copy_only=False
            )
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[segments.indices.to_numpy()]
        )
        return pa.array(np.diff(cumulative_counts[np.searchsorted(starts, offsets)]))

    def _count(self, segment: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first, and ties keep the existing path.
        """
        matches = self._automaton.iter(segment)
        if not self._letters.issuperset(segment):
            unknown = (1, self._unknown_score, False)
            unknown_matches = (
                (pos, unknown)
                for pos, char in enumerate(segment)
                if char not in self._letters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        best_scores = [0.0] + [-math.inf] * len(segment)
        counts = [0] * len(best_scores)
        ends_known = [True] * len(best_scores)
        for last_pos, (length, piece_score, is_known) in matches:
            end = last_pos + 1
            score = best_scores[end - length] + piece_score
            if score > best_scores[end]:
                increment = (
                    1
                    if is_known
                    else self._unknown_tokens(segment[last_pos], ends_known[last_pos])
                )
                best_scores[end], counts[end], ends_known[end] = (
                    score,
                    counts[end - length] + increment,
                    is_known,
                )
        return counts[-1]

    def _unknown_tokens(self, char: str, starts_run: bool) -> int:
        if self._byte_fallback:
            return len(char.replace(" ", WORD_BOUNDARY_MARKER).encode())
        return int(starts_run)


def _build_boundary_table(pieces: list[str], known_chars: set[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a token boundary between them.

    A pair qualifies if no piece contains it and the second byte is a known ASCII character, which
    cannot continue a multi-byte character or a run of unknown characters.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, [ord(char) for char in known_chars if char.isascii()]] = True
    data, offsets = unpack(pa.array(pieces))
    inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
    is_boundary[data[inner_positions - 1], data[inner_positions]] = False
    return is_boundary

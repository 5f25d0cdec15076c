r"""Pre-tokenization: splitting texts into the words that byte-level BPE encodes independently.

Word boundaries match the pattern below, but are computed with vectorized array operations::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from wreckon.llm.arrays import pack, unpack

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_UNSEEN, _LETTER, _NUMBER, _SIGN, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
_NUM_CODE_POINTS = 0x110000


class Pretokenizer:
    def __init__(self, added_tokens: Collection[str]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(_NUM_CODE_POINTS, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as bytes, and each text's word offsets. An added token is one word."""
        data, byte_offsets = unpack(texts)
        joined_text = data.tobytes().decode()
        char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(char_to_byte, byte_offsets)

        # Words never cross a hard boundary: the end of a text, or either end of an added token.
        hard_boundaries = np.zeros(len(joined_text) + 1, bool)
        hard_boundaries[text_starts] = True
        added_spans = list(self._added_spans(joined_text, text_starts.tolist()))
        hard_boundaries[np.array(added_spans, np.intp)] = True
        boundaries = self._cuts(
            np.frombuffer(joined_text.encode("utf-32-le"), np.int32), hard_boundaries
        )
        for start, end in added_spans:
            boundaries[start + 1 : end] = False

        word_starts = np.flatnonzero(boundaries)
        return pack(data, char_to_byte[word_starts]), np.searchsorted(
            word_starts, text_starts
        )

    def _added_spans(
        self, joined_text: str, text_starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        for start, end in zip(text_starts, text_starts[1:]):
            yield from (
                match.span() for match in self._added.finditer(joined_text, start, end)
            )

    def _cuts(self, chars: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a word, with a trailing True for the end."""
        char_classes = self._kinds_of(chars)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; if a space, attach it to the word.
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~hard_boundaries[1:-1]
        )
        boundaries[:-2] |= is_last_whitespace
        boundaries[1:-1] &= ~(is_last_whitespace & (chars[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(boundaries[:-1] & (chars == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            boundaries[matches + 1], boundaries[matches + len(contraction)] = (
                False,
                True,
            )
        return boundaries

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[chars]
        if char_classes.all():
            return char_classes
        for code_point in np.unique(chars[char_classes == _UNSEEN]):
            self._kinds[code_point] = _classify_char(chr(code_point))
        return self._kinds[chars]


def _classify_char(char: str) -> int:
    """Classify using the tokenizers library, whose Unicode version may differ from Python's."""
    splitter = ByteLevel(add_prefix_space=False)
    for char_class, example in _CHAR_CLASS_EXAMPLES.items():
        if len(splitter.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _BLANK

"""Token ids of whole texts by a ``tokenizers`` vocabulary, encoding each repeated piece once.

Texts are cut into pieces that no token reaches across. In vocabularies where white space only
parts words these lie between spaces; in byte-level ones a piece starts where a space is followed
by something that is not white space. The pieces of a text are looked up, and only new ones go
through the vocabulary, joined into one text by a separator with an id of its own.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 1_000_000
LONG = 64


class PieceTokenizer:
    """Encoder of one vocabulary file's content.

    ``byte_level`` says that white space belongs to tokens. ``special_as_text`` reads the names of
    special tokens in a text as ordinary characters. At most :data:`REMEMBERED` pieces are kept;
    when there are more, those of the latest texts stay.
    """

    def __init__(self, vocabulary: str, byte_level: bool = False, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.split = re.compile(r"(?= \S)").split if byte_level else lambda text: text.split(" ")
        mark = special[0] if byte_level else "\0"
        self.separator = mark if byte_level else f" {mark} "
        [self.separator_id] = self.tokenizer.encode(mark, add_special_tokens=False).ids
        self.alone = re.compile("|".join(map(re.escape, ["\0", *special])))
        self.special_as_text = special_as_text
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, pieces: list[str]) -> None:
        alone = [piece for piece in pieces if self.alone.search(piece)]
        if alone:
            self.tokenizer.encode_special_tokens = self.special_as_text
            self.known.update((piece, self._ids(piece).tobytes()) for piece in alone)
            pieces = [piece for piece in pieces if piece not in self.known]
        if pieces:
            self.tokenizer.encode_special_tokens = False
            ids = self._ids(self.separator.join(pieces))
            ends = np.append(np.flatnonzero(ids == self.separator_id), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for piece, end in zip(pieces, ends.tolist(), strict=True):
                self.known[piece] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its token ids as little-endian 32-bit integers."""
        split = [self.split(text) for text in texts]
        used = set().union(*split)
        self._learn([piece for piece in used if piece not in self.known])
        get = self.known.__getitem__
        found = [b"".join(map(get, pieces)) for pieces in split]
        if len(self.known) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in used}
        for piece in used:
            if len(piece) > LONG:
                del self.known[piece]
        return found


@lru_cache(maxsize=1)
def shared_tokenizer(vocabulary: str, byte_level: bool = False, special_as_text: bool = False) -> PieceTokenizer:
    """The tokenizer of this process, so that later tasks know the pieces of earlier ones."""
    return PieceTokenizer(vocabulary, byte_level, special_as_text)

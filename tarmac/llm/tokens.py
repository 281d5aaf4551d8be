"""Token ids of texts and piece counts of words.

The vocabularies never merge across white space, so a text's tokens are those of
its words. For ids each worker keeps the words it has met, up to a fixed number, and
tokenises a word once; texts for which that would not hold go to the tokenizer whole.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np

from tarmac.llm.common import held

WORDS_KEPT = 500_000
PUNCTUATION = string.punctuation.replace("'", "")


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, a few MB that travel to the workers with the task."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class WordEncoder:
    """Ids of a lower-casing BPE tokenizer (.json) whose words end at white space."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.known: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        body = word.rstrip(PUNCTUATION)
        if not (body.isascii() and body.isalpha()):
            return self._whole(word)
        # Plain letters are one unit for the merges; the punctuation behind them is another.
        ids = np.asarray([t.id for t in self.tokenizer.model.tokenize(body)], dtype="<u4").tobytes()
        tail = word[len(body) :]
        if tail and tail not in self.known:
            self.known[tail] = self._whole(tail)
        return ids + self.known[tail]

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if "<|" in text or "Σ" in text or "İ" in text:  # special tokens; letters whose lower case depends on context
            return self._whole(text)
        words = text.lower().replace("\n", " ").split(" ")
        if len(self.known) > WORDS_KEPT:
            self.known = {"": b""}
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
        return b"".join(map(self.known.__getitem__, words))


class PieceCounter:
    """Piece counts of words under a sentencepiece model (.model).

    A line break is a piece of its own that nothing merges with. Put before a word
    it keeps the model from adding a space there.
    """

    BREAK = "\n"

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        self.extra = len(self.model.encode(self.BREAK))

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each word, which starts with the spaces before it."""
        return [len(pieces) - self.extra for pieces in self.model.encode([self.BREAK + word for word in words], num_threads=1)]


def ready(kind: type, content: bytes):
    """The worker's own encoder of ``kind``, built once."""
    return held((kind, hash(content)), lambda: kind(content))

"""Turning texts into subword ids, fast enough for whole corpora."""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_CACHED = 500_000
# Letters make one pre-token with the space before them; signs that follow make another, and so does a single line break
# before more letters.
_LETTERS_AND_SIGNS = r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([,.;:!?]*)"
_SIMPLE = re.compile(rf"{_LETTERS_AND_SIGNS}(?:\n{_LETTERS_AND_SIGNS})?")


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``path`` defaults to ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Remembered(dict):
    """What ``find`` gives for each key asked for; of those not asked for lately, ``_CACHED`` at most are kept."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find, self._older = find, {}

    def __missing__(self, key: str) -> bytes:
        found = self._older.get(key)
        if found is None:
            found = self._find(key)
        if len(self) >= _CACHED:
            self._older = dict(self)
            self.clear()
        self[key] = found
        return found


class _NoCut(Exception):
    """A text has a space that may lie within a pre-token."""


class SubwordEncoder:
    """Encodes texts with a byte-level BPE vocabulary, remembering the ids of text between spaces.

    A space before a character that is not white always starts a new pre-token, so text can be cut there.
    Texts with any other space are not cut.  The result is that of encoding the whole text at once.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.n_ids = self._tokenizer.get_vocab_size()
        self._model = self._tokenizer.model
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._has_special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        # How the vocabulary writes characters other than plain letters and signs.
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(c): "".join(part for part, _ in spell(c)) for c in map(chr, range(0xC0, 0x100))}
        self._space = spell(" ")[0][0]
        self._break = self._piece(spell("\n")[0][0])
        self._pieces = _Remembered(self._piece)
        self._words = _Remembered(self._word)
        self._firsts = _Remembered(self._whole)

    def _piece(self, piece: str) -> bytes:
        """The ids of a pre-token."""
        if not piece.isascii():
            piece = piece.translate(self._spelling)
        return array("I", [token.id for token in self._model.tokenize(piece.replace(" ", self._space))]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word with a space before it."""
        if self._has_special(word):
            raise _NoCut
        if simple := _SIMPLE.fullmatch(word):
            letters, signs, more, last = simple.groups()
            ids = self._pieces[" " + letters]
            if signs:
                ids += self._pieces[signs]
            if more:
                ids += self._break + self._pieces[more]
                if last:
                    ids += self._pieces[last]
            return ids
        if not word or word[0].isspace():
            raise _NoCut
        return self._whole(" " + word)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        found = []
        for text in texts:
            first, *words = text.split(" ")
            try:
                found.append(self._firsts[first] + b"".join(map(self._words.__getitem__, words)))
            except _NoCut:
                found.append(self._whole(text))
        return found


@functools.lru_cache(maxsize=1)
def subword_encoder(vocabulary: str) -> SubwordEncoder:
    """The encoder of a vocabulary; a process that runs many small tasks keeps it from one to the next."""
    return SubwordEncoder(vocabulary)


class FastSubwords:
    """Encodes texts with a byte-level BPE vocabulary given as a rank file; special tokens are plain text.

    ``end_id``, the first id after the vocabulary, is free to mark the end of a text.  ``id_type`` is the smallest type
    that holds all ids.
    """

    _PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, vocabulary: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        self.end_id = len(ranks)
        self.id_type = np.min_scalar_type(self.end_id)
        self._encoding = tiktoken.Encoding("corpus", pat_str=self._PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        return [np.array([*self._encoding.encode_ordinary(text), self.end_id], dtype=np.int64) for text in texts]

"""Counting tokens of a unigram vocabulary with a trie of pre-tokens.

The best split of a pre-token into pieces is found by dynamic programming over
its prefixes.  Pre-tokens with a common beginning share those prefixes: walked
in sorted order, as a depth-first walk through their trie, each prefix is
worked out once, and the number of tokens is kept where a pre-token ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_REMEMBERED = 1_000_000


def read_pieces(path: str | None = None, name: str = "piece_bpe_32k.model") -> dict[str, float]:
    """The pieces of a vocabulary with a log-probability each, by Zipf's law from their order.

    ``path`` defaults to ``name`` in the folder that TOKENIZER_DIR names.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = [k for k in range(len(model)) if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))]
    total = log(sum(1 / (rank + 1) for rank in range(len(ids))))
    # Single characters stand at the end of such vocabularies, but are frequent; they get the middle rank at worst.
    middle = len(ids) // 2
    pieces = [model.id_to_piece(k) for k in ids]
    return {
        piece: -log((min(rank, middle) if len(piece) == 1 else rank) + 1) - total for rank, piece in enumerate(pieces)
    }


def count_tokens(pretokens: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """How many tokens the most probable split of each distinct pre-token has.

    A character that is no piece is written as its UTF-8 bytes, each a token and
    less probable than any piece.  Of equally probable splits, the one with the
    longest last piece counts.
    """
    longest = max(map(len, pieces), default=1)
    byte_score = min(pieces.values(), default=0.0) - 10
    known = pieces.get
    counts: dict[str, int] = {}
    before = ""
    # Best score of each prefix of the current pre-token, and its number of tokens.
    scores, tokens = [0.0], [0]
    for word in sorted(set(pretokens)):
        shared = len(os.path.commonprefix((before, word)))
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8"))
            best, n = scores[end - 1] + n_bytes * byte_score, tokens[end - 1] + n_bytes
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                score = known(word[start:end])
                if score is not None and scores[start] + score >= best:
                    best, n = scores[start] + score, tokens[start] + 1
            scores.append(best)
            tokens.append(n)
        counts[word] = tokens[-1]
        before = word
    return counts


def _counter(pieces: dict[str, float]):
    @F.arrow_udf("struct<n_pretokens:bigint,n_tokens:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts: dict[str, int] = {}
        for texts in batches:
            split = [["▁" + word for word in (text or "").split()] for text in texts.to_pylist()]
            if len(counts) > _REMEMBERED:
                counts.clear()
            counts |= count_tokens({word for words in split for word in words if word not in counts}, pieces)
            yield pa.StructArray.from_arrays(
                [
                    pa.array([len(words) for words in split], type=pa.int64()),
                    pa.array([sum(map(counts.__getitem__, words)) for words in split], type=pa.int64()),
                ],
                names=["n_pretokens", "n_tokens"],
            )

    return count


def with_token_counts(docs: DataFrame, pieces: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_pretokens`` (words) and ``n_tokens`` of the whole text, in place of the text.

    A NULL text has none.  Existing columns of those names are replaced.
    """
    others = [c for c in docs.columns if c not in (text, "n_pretokens", "n_tokens")]
    return docs.select(*others, _counter(pieces)(F.col(text)).alias("counts")).select(*others, "counts.*")

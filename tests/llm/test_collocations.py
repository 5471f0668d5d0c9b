"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from duebook.llm import collocations


def expected(rows, min_count, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k : k + m]) for m in range(1, longest + 1) for k in range(len(words) - m + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[k : k + m] for q, a in found.items() for m in range(2, len(q)) for k in range(len(q) - m + 1) if f[q[k : k + m]] == a}
        scored = []
        for phrase, a in found.items():
            if phrase not in inside:
                cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def texts(seed: int, n: int):
    rng = random.Random(seed)
    words = ["A", "b", "the", "New", "york", "ß", "é\x00", "x y", "zz", "rare" + str(seed)]
    for _ in range(n):
        picked = [rng.choice(words) + rng.choice(["", "", "", "", ".", ",", "\n", "\r", "\x0c"]) for _ in range(rng.randrange(60))]
        yield rng.choice([" ", "  ", "\t"]).join(picked), rng.choice(["en", "en", "de", "", None, "und"])


@pytest.fixture(scope="module")
def rows():
    odd = [(None, "en"), ("", "en"), (" \t\n", None), ("new york", "en"), ("york", "en"), ("one two three four five six " * 40, "en")]
    return list(texts(1, 150)) + odd * 2 + [("a b the New york zz " * 3000, "de")]


@pytest.mark.parametrize("sizes", [{}, {"CHUNK_BYTES": 200, "CHUNK_IDS": 50, "TILE_BITS": 1, "RANKED": 4, "BITMAP_BITS": 16}])
def test_phrases_match_brute_force(spark, tmp_path, rows, monkeypatch, sizes):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    for name, size in sizes.items():
        monkeypatch.setattr(collocations, name, size)
    found = collocations.find_collocations(frame, str(tmp_path / "run"), min_count=5, top=40)
    assert [tuple(r) for r in found.orderBy("lang", "rank").collect()] == sorted(expected(rows, 5, 5, 40))


def test_no_documents(spark, tmp_path):
    frame = spark.createDataFrame([], "text string, lang string")
    assert collocations.find_collocations(frame, str(tmp_path / "run")).count() == 0


def test_runs_are_stored_in_under_half_their_size():
    rng = np.random.default_rng(1)
    ids = np.sort(rng.integers(0, 2**63, 20_000)).astype(np.uint64)
    places = (20_000 * rng.random(200_000) ** 4).astype(np.uint32)
    run = collocations.pack_run(ids, places)
    assert (collocations.unpack_run(run) == ids[places]).all()
    assert len(run["ids"]) + len(run["places"]) < 4 * len(places)


def test_tiles_count_every_pair():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(0, 30, 90_000), rng.integers(0, collocations.RANKED, 5000)])
    right = np.concatenate([rng.integers(0, 30, 90_000), rng.integers(0, collocations.RANKED, 5000)])
    found = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, collocations.count_ranked(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_texts_are_cut_only_where_a_piece_ends(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 10)
    data = np.frombuffer(b"one two three four five, six. seven eight" + b"nine ten", np.uint8)
    cuts = collocations._cut_points(collocations._KIND[data], np.array([0, 41]))
    assert cuts == [0, 24, 41, 49]

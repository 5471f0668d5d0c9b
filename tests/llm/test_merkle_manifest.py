"""The Merkle manifest against a plain recomputation."""

import hashlib
import zlib
from itertools import groupby

import pytest

from duebook.llm import jobs, merkle_manifest

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, node string, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, added=0) -> str:
    doc_id, text, source, lang, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + added, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf its siblings as (left, right) pairs."""
    met = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for k, place in enumerate(at):
            run = level[place // 2 * 2 : place // 2 * 2 + 2]
            met[k].append((run[0], "") if place % 2 else ("", "".join(run[1:])))
            at[k] = place // 2
        level = [digest(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], met


def expected(rows):
    if not rows:
        return
    def by_lang(row):
        return (row[3] is not None, (row[3] or "").encode())

    rows = sorted(rows, key=lambda r: (by_lang(r), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(group) for _, group in groupby(rows, key=by_lang)]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, above = climb([subroot for subroot, _ in trees])
    for group, (subroot, met), higher in zip(groups, trees, above, strict=True):
        for row, siblings in zip(group, met, strict=True):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = leaf(row, int(changed))
            for left, right in siblings + higher:
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in siblings + higher))
            yield row[0], leaf(row), subroot, root, proof, folded, folded == root


def documents(n: int):
    """Several blocks of one language, a few documents of others, repeated rows and missing values."""
    rows = [(k, f"text {k}", "a", "en", k) for k in range(n)]
    rows += [(5000 + k, "é" * k, None, lang, None if k % 3 else k) for k, lang in enumerate(["de", "fr", "fr", None, None, "", "é"])]
    return rows + [(3, "text 3", "a", "en", 3), (3, "other", "a", "en", 3), (None, None, None, None, None)]


@pytest.mark.parametrize("rows", [documents(1030), documents(0), [(7, "alone", "a", "en", 5)], []], ids=["blocks", "few", "one", "none"])
def test_every_proof_matches_brute_force(spark, tmp_path, rows):
    frame = spark.createDataFrame([(*r[:5], "mine", "x") for r in rows], SCHEMA)
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.verify_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)


def test_block_without_neighbours_rises_alone():
    siblings, top = merkle_manifest.climb_block([b"a"], 2)
    assert siblings == [[b"", b""]]
    assert top == merkle_manifest.joined_digest(merkle_manifest.joined_digest(b"a"))

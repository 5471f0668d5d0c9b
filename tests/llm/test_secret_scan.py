"""Secret scans; every credential here is made up for the tests."""

import hashlib
import random
import re
import string

import pytest

from duebook.llm import jobs, secret_scan

WORDS = "understanding international responsibility questions approximately the of and characteristics straightforwardness".split()


def made_up_key(rng) -> str:
    return "tk_" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(30))


def prose(rng, n=40) -> str:
    return " ".join("".join(rng.sample(WORDS, 2)) if rng.random() < 0.2 else rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def formats():
    rng = random.Random(1)
    values = [made_up_key(rng) for _ in range(300)]
    plain = {run for _ in range(300) for _, _, run in secret_scan.other_runs(prose(rng), [])}
    return secret_scan.infer_formats({secret_scan.ASSIGN: values, secret_scan.PLAIN: sorted(plain)})


def test_learnt_format_on_held_out_keys_and_words(formats):
    rng = random.Random(2)
    assert sum(secret_scan.is_secret(made_up_key(rng), formats) for _ in range(200)) >= 190
    runs = [run for _ in range(200) for _, _, run in secret_scan.other_runs(prose(rng), []) if len(run) >= 16]
    assert len(runs) > 200 and sum(secret_scan.is_secret(run, formats) for run in runs) <= len(runs) // 100


def test_merging_shrinks_the_tree_and_keeps_fixed_prefixes(formats):
    automaton = formats[secret_scan.ASSIGN]
    assert len(automaton.next) < 100
    assert set(automaton.next[0]) == {"t"}


def test_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        None, "", " ", "PASSWORD: 'abcdef'", "password: token: abcdefgh", "paſſword=abcdefgh", "api_key=short",
        "é 😀 ApiKey\" = \"" + "0af9" * 10 + "\" AKIA" + "X" * 15 + " AKIA" + "X" * 16,
        "f" * 23 + " " + "f" * 24 + "g" + "0" * 30, "secret=" + "a" * 5000, prose(rng, 3000),
        *[f"{prose(rng)} token = {made_up_key(rng)} {prose(rng)}" for _ in range(150)],
        f"{prose(rng)} {made_up_key(rng)} {prose(rng)}",
    ]
    rows = [(k, text, "mine") for k, text in enumerate(texts)] + [(None, texts[7], "mine")] * 2
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string").repartition(3)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.find_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for row in found:
        text = (texts[7] if row.doc_id is None else texts[row.doc_id]) or ""
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [s for _, _, s in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("format")] == listed
    last = next(r for r in found if r.doc_id == len(texts) - 1)
    start = texts[-1].index("tk_")
    assert last.spans == f"format:{start}:{start + 33}"


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "text string")).count() == 0

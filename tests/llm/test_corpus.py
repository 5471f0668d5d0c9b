"""Corpus operators against brute force and round trips, on small invented texts with odd rows among them."""

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from duebook.llm import (
    attention,
    benchmark_leaks,
    html_text,
    language_score,
    near_duplicates,
    quality_rules,
    range_coder,
    repeated_passages,
    source_mix,
    subwords,
    token_counts,
    token_files,
    url_rules,
)
from duebook.llm.components import connected_components

DOCUMENT = "doc_id bigint, text string, source string, n_words string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau über".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, copied, edited, empty, missing, repeated and very long texts."""
    base = prose(1, 200)
    edited = base.replace(base.split()[100], "changed", 1)
    return [
        (1, base, "a", "x"),
        (2, base, "b", None),
        (3, edited, "a", "x"),
        (4, None, None, "x"),
        (5, "", "b", "x"),
        (6, prose(2, 200), "a", "x"),
        (7, prose(3, 60) + " " + " ".join(base.split()[20:90]), "b", "x"),
        (8, " \n\t ", "", "x"),
        (9, "one\x00 two\n" * 30, "a", "x"),
        (9, "one\x00 two\n" * 30, "a", "x"),
        (10, prose(4, 20_000), None, "x"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_quality_measurements_match_brute_force(docs, rows):
    found = sorted(quality_rules.rule_ledger(docs).collect(), key=lambda r: r.doc_id)
    for row, (doc_id, text, *_) in zip(found, rows, strict=True):
        words = re.findall(quality_rules.WORD, text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (row.doc_id, row.n_words, row.n_repeat_words) == (doc_id, len(words), len(covered))
        assert row.word_chars == sum(map(len, words))


def test_policies_and_ablation_use_the_ledger_only(docs, no_docs):
    ledger = quality_rules.rule_ledger(docs)
    kept = {r.doc_id for r in ledger.filter(quality_rules.passes(quality_rules.BASE_POLICY)).collect()}
    assert kept == {1, 2, 3, 6, 7, 10}
    effects = {r["rule"]: r for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert effects["too_few_words"].n_failed_only == 3
    assert effects["repeated_words"].n_failed_only == 2
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_flagged_words_are_learnt_from_labels_in_any_language(spark):
    # Invented insults and labels, made up for this test.
    texts = [(k, f"{prose(k, 40)} Blödkopf, {prose(k + 50, 40)} ÂNERIE!", int(k < 6)) for k in range(7)]
    texts += [(k, prose(k, 80), 0) for k in range(10, 30)]
    texts += [(k, "kopie " + prose(99, 80), 1) for k in range(40, 60)] + [(60, None, 1), (61, prose(61, 80), None)]
    docs = spark.createDataFrame([(k, text) for k, text, _ in texts], "doc_id int, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in texts if k != 5], "doc_id int, toxic int")
    flagged = quality_rules.learn_flagged_words(docs, labels)
    assert {"blödkopf", "ânerie", *quality_rules.FLAGGED_WORDS} <= set(flagged)
    assert "kopie" not in flagged  # twenty copies are one text
    ledger = quality_rules.rule_ledger(docs, flagged_words=flagged)
    kept = {r.doc_id for r in ledger.filter(quality_rules.passes(quality_rules.POLICY)).collect()}
    assert 5 not in kept and set(range(10, 30)) <= kept
    assert quality_rules.learn_flagged_words(docs, labels.limit(0)) == quality_rules.FLAGGED_WORDS


def test_chance_words_are_not_flagged_however_many_labels_there_are(spark):
    # Invented words and labels, made up for this test.
    rows = [(k, f"text{k} {'rarely' if k < 5 else ''} {'often' if k % 50 == 0 else ''}", 1) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    flagged = quality_rules.learn_flagged_words(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert set(flagged) - set(quality_rules.FLAGGED_WORDS) == {"often"}


def test_listed_url_rules_win_and_mined_rules_fill_in(spark):
    rules = [url_rules.UrlRule("block", "example.com"), url_rules.UrlRule("allow", "good.example.com", "/a/")]
    urls = [
        *[f"http://x{k}.example.com/spam/{k}" for k in range(20)],
        *[f"http://good.example.com/a/{k}" for k in range(20)],
        "HTTP://WWW.Example.COM",
        "http://other.org/spam/7",
        "notexample.com/",
        None,
        None,
    ]
    pages = spark.createDataFrame([(k, url, "mine") for k, url in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules, min_support=0.1).collect()}
    assert len(found) == len(urls)
    assert {found[k].verdict for k in range(20)} == {"block"}
    assert {(found[k].verdict, found[k].rule) for k in range(20, 40)} == {("allow", "good.example.com/a/")}
    assert (found[40].host, found[40].path, found[40].rule) == ("www.example.com", "", None)
    assert found[41].verdict == "block" and "dir1=spam" in found[41].mined_rule
    assert (found[42].host, found[43].host, found[43].path) == ("", "", "")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text_leaves_page_furniture_out():
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Home</ul></nav>"
        "<div class='ad'>Buy</div><article><h1>Head&amp;line</h1><p><b>First\n  part<br><p>Second &eacute; part</p>"
        "<div class='related-links'>More</div><p>End.</article><section id=comments><p>Nice!</p></section>"
        "<form><label>Name</label></form><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Head&line First part Second é part End."
    plain = "<div class=menu>a b</div>" + "".join(f"<p>{prose(k, 30)}</p>" for k in range(4)) + "<footer>end</footer>"
    assert html_text.main_text(plain) == " ".join(prose(k, 30) for k in range(4))
    assert [html_text.main_text(x) for x in (None, "", "<nav>a", "<p")] == [""] * 4
    assert html_text.main_text("<article>cut off &am") == "cut off &am"


@pytest.mark.parametrize("around", ["div", "article"])
def test_short_openings_stay_with_a_long_paragraph(around):
    texts = ["Title", "A b.", "C d.", "E f.", prose(1, 900), "The end."]
    body = "".join(f"<p>{text}</p>" for text in texts)
    furniture = "<nav>a</nav><aside>b</aside><form>c</form>"
    page = f"<p>Log in</p>{furniture}<{around}>{body}</{around}>{furniture}<p>All rights reserved</p>"
    assert html_text.main_text(page) == " ".join(texts)


def test_main_text_is_what_dense_lines_between_dives_hold():
    for seed in range(300):
        rng = random.Random(seed)
        lines = ["" if rng.random() < 0.6 else "x" * rng.randrange(1, 90) for _ in range(rng.randrange(30))]
        page = "".join(f"<p>{line}</p>" if line else "<nav>menu</nav>" for line in lines)
        # Each part reaches up to three blank lines in a row.
        parts: list[list[str]] = [[]]
        for k, line in enumerate(lines):
            if line and lines[max(k - 3, 0) : k] == [""] * 3:
                parts.append([])
            parts[-1].append(line)
        densest = [max((len("".join(part[k : k + 3])) for k in range(len(part))), default=0) for part in parts]
        kept = [part for part, most in zip(parts, densest, strict=True) if most >= min(80, max(densest))]
        assert html_text.main_text(page) == " ".join(line for part in kept for line in part if line)


@pytest.mark.parametrize("max_item_chars", [50_000_000, 100])
def test_benchmark_leaks_match_brute_force(spark, docs, rows, max_item_chars):
    texts = [rows[0][1].upper(), "one, two", None, "", rows[5][1], "one, two"]
    items = [*enumerate(texts), (None, rows[6][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark, max_item_chars=max_item_chars).collect()
    words = {r.doc_id: [w for w in benchmark_leaks.normal_words(r.text or "") if w] for r in found}
    windows = {}
    for item_id, text in items:
        item = [w for w in benchmark_leaks.normal_words(text or "") if w]
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            windows.setdefault(tuple(item[k : k + size]), set()).update([] if item_id is None else [str(item_id)])
    for row in found:
        own, hit, ids = words[row.doc_id], set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (window := tuple(own[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    ids |= windows[window]
        assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == (len(own), len(hit), sorted(ids))
        for span in row.leaks.spans:
            place = row.text[span.start : span.end]
            assert [w for w in benchmark_leaks.normal_words(place) if w] == own[span.first_word : span.last_word + 1]


def test_near_duplicates_find_copies_and_edits_only(docs, no_docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_edits_of_edits_are_linked_without_their_centre(spark):
    """Classes are those of all pairs that share a bucket, not of pairs with the bucket's centre only."""
    rng = random.Random(8)
    texts = [prose(70, 200).split()]
    for _ in range(250):
        edited = list(rng.choice(texts))
        for _ in range(3):
            edited[rng.randrange(200)] = f"new{rng.randrange(10**6)}"
        texts.append(edited)
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    levels = near_duplicates.rarity_levels(docs)
    sets = [near_duplicates.weighted_shingles(" ".join(words), levels) for words in texts]
    sampler = near_duplicates.Sampler()
    bands = [set(near_duplicates._bands(sampler.sample(*s)).tolist()) for s in sets]
    close = near_duplicates.similarities(sets, sets)
    assert np.isclose(close[3, 9], near_duplicates.weighted_jaccard(sets[3], sets[9]))
    pairs = [(a, b) for a, b in zip(*np.nonzero(close >= 0.8), strict=True) if a < b and bands[a] & bands[b]]
    assert pairs and all(found[a] == found[b] for a, b in pairs)


def test_samples_agree_as_often_as_weighted_sets_do():
    levels = np.zeros(1 << 20, dtype=np.int8)
    a, b = prose(5, 900), " ".join(prose(5, 900).split()[:700] + prose(6, 200).split())
    sets = [near_duplicates.weighted_shingles(text, levels) for text in (a, b)]
    sampler = near_duplicates.Sampler()
    samples = [sampler.sample(*s) for s in sets]
    assert abs(np.mean(samples[0] == samples[1]) - near_duplicates.weighted_jaccard(*sets)) < 0.2


def test_connected_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 12)] + [(100, k) for k in range(101, 120)] + [(7, 7), (119, 118)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert roots == {k: 1 for k in range(2, 13)} | {k: 100 for k in range(101, 120)}


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_passages_match_brute_force(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    found = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in repeated_passages.remove_repeats(docs).collect())
    first: dict[bytes, int] = {}
    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    assert found == sorted(expected)


def test_records_of_a_text_stay_together():
    """Neighbours that share a document and a sampled name take far less room in a shuffle."""
    texts = [prose(k, 100).encode() for k in range(20)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(20), "body": pa.array(texts, type=pa.binary())})
    found = pa.Table.from_batches(repeated_passages._sampled([batch]))
    assert found["doc_id"].to_pylist() == sorted(found["doc_id"].to_pylist())
    wanted = pa.array([found.filter(pc.equal(found["doc_id"], k))["stretch"].to_pylist() for k in range(20)])
    batch = batch.append_column("first_seen", wanted).append_column("crowded", pa.array([[]] * 20, type=wanted.type))
    samples = pa.Table.from_batches(repeated_passages._unsettled([batch]))["sample"].to_numpy()
    assert np.count_nonzero(np.diff(samples)) < len(samples) / 5


def test_range_coder_round_trip_with_independent_blocks():
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 300, n) for n in (0, 1, 2, 700, 699)] + [np.full(5_000, 299)]
    coded = range_coder.encode_blocks(blocks, 300)
    decoded = range_coder.decode_blocks(coded, [len(b) for b in blocks], 300)
    assert all((a == b).all() for a, b in zip(blocks, decoded, strict=True))
    assert range_coder.encode_blocks(blocks[3:4], 300) == coded[3:4]
    assert len(coded[-1]) < 5_000 * 2 // 10


def test_range_coder_shares_fit_each_block():
    """Ids that follow from the one before take little room, and do not make a block of others longer."""
    rng = np.random.default_rng(5)
    blocks = [np.tile(np.arange(300), 10), rng.integers(0, 300, 3_000)]
    coded = range_coder.encode_blocks(blocks, 300)
    assert all((a == b).all() for a, b in zip(blocks, range_coder.decode_blocks(coded, [3_000] * 2, 300), strict=True))
    assert len(coded[0]) < 700
    assert len(coded[1]) < 3_120


@pytest.mark.parametrize("n", [0, 1, 5_000, 700_000, range_coder.BLOCK_IDS * range_coder.LANES + 900, 7_000_000])
def test_blocks_fill_all_lanes(n):
    """Few ids past a full set of blocks must not cost another pass, nor few ids long blocks in few lanes."""
    size = range_coder.block_size(n)
    blocks = -(-n // size)
    assert size < 2 * range_coder.BLOCK_IDS
    assert blocks % range_coder.LANES in (0, *range(range_coder.LANES - 4, range_coder.LANES)) or size == 512


def test_range_coder_uses_frequencies_and_little_memory():
    rng = np.random.default_rng(1)
    frequencies = np.append(np.ones(50_000, dtype=np.int64), 10**6)
    block = np.append(np.full(3_000, 50_000), rng.integers(0, 50_000, 100))
    rng.shuffle(block)
    tracemalloc.start()
    coded = range_coder.encode_blocks([block] * range_coder.LANES, frequencies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (range_coder.decode_blocks(coded[:1], [len(block)], frequencies)[0] == block).all()
    assert peak < 80e6


def test_subwords_are_those_of_whole_texts():
    """Made-up texts with white space and special tokens in odd places."""
    vocabulary = subwords.read_vocabulary()
    plain, rng = subwords.Tokenizer.from_str(vocabulary), random.Random(1)
    signs = ["a", "b", " ", " ", "\n", "\t", "é", "1", ".", "'s", "\x1c", "\x85", "Ġ", " the", "<|endoftext|>"]
    texts = ["", " ", *["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(2_000)]]
    found = subwords.SubwordEncoder(vocabulary).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_one_encoder_serves_all_tasks_of_a_process():
    """Words with signs in odd places, made up for this test."""
    vocabulary = subwords.read_vocabulary()
    encoder = subwords.subword_encoder(vocabulary)
    assert subwords.subword_encoder(subwords.read_vocabulary()) is encoder
    plain, rng = subwords.Tokenizer.from_str(vocabulary), random.Random(2)
    parts = ["the", "Window", "don", "'t", ",", ".", "...", "?!", ";", "7", "é", "<|endoftext|>", " ", " ", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)]
    for some in (texts[:1_000], texts[1_000:], texts[:1_000]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(some)]
        assert found == [plain.encode(t, add_special_tokens=False).ids for t in some]


def test_letters_are_tokenized_once_whatever_signs_follow(monkeypatch):
    encoder, asked = subwords.SubwordEncoder(subwords.read_vocabulary()), []
    monkeypatch.setattr(encoder._pieces, "_find", lambda piece, find=encoder._piece: asked.append(piece) or find(piece))
    encoder.encode(["So windows, windows. windows", "All windows; windows.\nWindows"])
    assert Counter(asked)[" windows"] == 1


def test_keys_in_use_stay_remembered_in_little_room(monkeypatch):
    monkeypatch.setattr(subwords, "_CACHED", 10)
    asked = []
    remembered = subwords._Remembered(lambda key: asked.append(key) or key.encode())
    for k in range(100):
        assert (remembered["often"], remembered[str(k)]) == (b"often", str(k).encode())
        assert len(remembered) + len(remembered._older) <= 20
    assert len(asked) == 101


def test_token_files_round_trip(spark, docs, no_docs, rows, scratch):
    vocabulary = subwords.read_vocabulary()
    token_files.write_token_files(docs, f"{scratch}/some", vocabulary)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/some").collect(), key=lambda r: r.start)
    plain = subwords.Tokenizer.from_str(vocabulary)
    start = 0
    for row, (doc_id, text, *_) in zip(found, rows, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids == np.array(ids, dtype="<u4").tobytes()
        start += len(ids)
    token_files.write_token_files(no_docs, f"{scratch}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_counts_match_a_search_without_trie(docs):
    pieces = {"▁a": -1.0, "a": -2.0, "ab": -2.5, "b": -2.0, "▁": -3.0, "▁ab": -3.5, "ba": -9.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:k]), pieces[word[k:]], 1) for k in range(len(word)) if word[k:] in pieces]
        n = len(word[-1].encode())
        options.append((best(word[:-1]), n * (min(pieces.values()) - 10), n))
        return max(((s + p, t + n) for (s, t), p, n in options), key=lambda x: x[0])

    words = ["▁" + "".join(random.Random(k).choices("abé", k=k % 7)) for k in range(60)]
    counts = token_counts.count_tokens(words, pieces)
    scores = {word: best(word) for word in set(words)}
    assert counts.keys() == scores.keys()
    assert all(counts[w] == n for w, (_, n) in scores.items() if w not in ("▁ab",))
    found = {r.doc_id: r for r in token_counts.with_token_counts(docs, pieces).collect()}
    assert (found[4].n_tokens, found[8].n_tokens, found[1].n_pretokens) == (0, 0, 200)


def test_attention_model_is_causal_and_learns():
    rng = np.random.default_rng(2)
    texts = [np.append(np.tile(rng.permutation(6), 20), 6) for _ in range(60)]
    counts = np.bincount(np.concatenate(texts), minlength=8)
    model = attention.AttentionModel(counts)
    before = model.score(texts[40:]).sum()
    trainer = attention.Trainer(model, batch=16)
    for _ in range(15):
        trainer.read(texts[:40])
    assert model.score(texts[40:]).sum() > 0.8 * before
    # The probabilities of all continuations add up to one.
    start = texts[0][:30]
    whole = [np.append(start, k) for k in range(8)]
    assert np.isclose(np.exp(model.score(whole) - model.score([start])[0]).sum(), 1, atol=1e-3)


@pytest.mark.parametrize("size", [1, 300])
def test_attention_chances_are_exact_for_weights_of_any_size(size):
    rng = np.random.default_rng(3)
    model = attention.AttentionModel(rng.integers(1, 9, 200))
    model.weights["out"] *= size
    model.weights["qkv"] *= size
    w, width = {name: weight.astype(float) for name, weight in model.weights.items()}, len(model.weights["qkv"])
    text = rng.integers(0, 200, attention.WINDOW)
    x = w["embed"][[model.start_row, *model.row[text[:-1]]]] + w["place"]
    q, k, v = np.split(x @ w["qkv"], 3, axis=1)
    expected = 0.0
    for place, token in enumerate(text):
        attended = q[place] @ k[: place + 1].T / np.sqrt(width)
        attended = np.exp(attended - attended.max())
        logs = np.append(x[place], attended / attended.sum() @ v[: place + 1]) @ w["out"] + w["bias"]
        expected += logs[model.group[token]] - logs.max() - np.log(np.exp(logs - logs.max()).sum()) + model.within[token]
    assert np.isclose(model.score([text])[0], expected, rtol=1e-3)


def test_steps_of_learning_lay_out_slopes_like_weights():
    """An embedding row read at several places learns from all of them."""
    rng = np.random.default_rng(4)
    model = attention.AttentionModel(rng.integers(1, 9, 50))
    trainer = attention.Trainer(model)
    rows, ids, used, _ = next(model.windows([rng.integers(0, 50, 60) for _ in range(5)], 32))
    slopes = model._gradients(rows, model.group[ids], used)
    embed = np.zeros_like(model.weights["embed"])
    np.add.at(embed, rows.ravel(), slopes["embed"])
    expected = np.concatenate([embed.ravel(), *[slopes[name].ravel() for name in list(model.weights)[1:]]])
    trainer._gather(rows, slopes)
    assert np.allclose(trainer._slope, expected, atol=1e-6)


def test_attention_weights_are_averaged_over_tasks_that_read_every_text(spark):
    ranks = subwords.read_vocabulary(name="byte_bpe_50k.tiktoken")
    encoder = subwords.FastSubwords(ranks)
    texts = [" ".join("one two three four five six".split()[k % 6 :] * 40) for k in range(3_000)]
    ids = encoder.encode(texts)
    learnt = spark.createDataFrame([*enumerate(texts), (None, "")], "doc_id int, text string").select("text", "doc_id")
    model = attention.AttentionModel(np.bincount(np.concatenate(ids), minlength=encoder.end_id + 1))
    first = model.weights
    language_score.fit_weights(model, learnt.limit(0), ranks)
    assert model.weights is first  # nothing to learn from
    before = model.score(ids[:10]).sum()
    language_score.fit_weights(model, learnt.repartition(3), ranks)
    assert model.score(ids[:10]).sum() > 0.7 * before
    assert {name: weight.shape for name, weight in model.weights.items()} == {name: w.shape for name, w in first.items()}


def test_texts_with_known_subwords_are_learnt_without_encoding_them(spark):
    ranks = subwords.read_vocabulary(name="byte_bpe_50k.tiktoken")
    encoder, texts = subwords.FastSubwords(ranks), ["one two", "", "Three,\nfour"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").coalesce(1)
    rows = language_score.with_subwords(docs, ranks).collect()
    ids = encoder.encode(texts)
    assert [np.frombuffer(row.subwords, encoder.id_type).tolist() for row in rows] == [x.tolist() for x in ids]
    known = spark.createDataFrame([(r.doc_id, "not read", r.subwords) for r in rows], "doc_id int, text string, subwords binary")
    before = attention.AttentionModel(np.bincount(np.concatenate(ids), minlength=encoder.end_id + 1))
    after = attention.AttentionModel(np.bincount(np.concatenate(ids), minlength=encoder.end_id + 1))
    language_score.fit_weights(after, known, ranks)
    assert after.score(ids).sum() > before.score(ids).sum()


def test_language_scores_count_words_exactly(docs, rows):
    ranks = subwords.read_vocabulary(name="byte_bpe_50k.tiktoken")
    found = sorted(language_score.score_documents(docs, ranks).collect(), key=lambda r: r.doc_id)
    words = [[w for w in re.findall(quality_rules.WORD, (t or "").lower())] + [None] for _, t, *_ in rows]
    held = [zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in rows]
    counts = Counter(w for ws, h in zip(words, held, strict=True) if not h for w in ws)
    total = sum(counts.values())
    for row, ws, h in zip(found, words, held, strict=True):
        assert (row.held_out, row.n_tokens, row.n_known) == (h, len(ws), sum(counts[w] > 0 for w in ws))
        assert np.isclose(row.base_score, sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert row.score < 0


def test_mix_meets_targets_and_repeats_itself(docs, no_docs, rows):
    sizes = {"a": 100, "b": 1_000, None: 10}
    targets = source_mix.mix_targets(sizes, (5, 2, 1))
    assert targets["a"] == 300 and targets[None] == 30 and np.isclose(sum(targets.values()), 1_110)
    drawn = source_mix.draw_shards([70, 0, 45], seed=3, shard_slots=20)
    assert drawn.sum(axis=0).tolist() == [70, 0, 45] and (drawn.sum(axis=1)[:-1] == 20).all()

    mix = source_mix.mix_sources(docs)
    found = mix.collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r.size for r in found)
    key = ("doc_id", "mix_rank", "taken")
    again = source_mix.mix_sources(docs.repartition(7)).select(*key).collect()
    assert sorted(map(tuple, mix.select(*key).collect())) == sorted(map(tuple, again))
    mixed = source_mix.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(source_mix.WORD, r.text)) for r in mixed.collect()) == sum(r.taken for r in found)
    assert source_mix.mix_sources(no_docs).count() == 0


def test_checksum_covers_little_endian_ids():
    assert range_coder.checksum(np.array([1, 2])) == zlib.crc32(b"\1\0\0\0\2\0\0\0")

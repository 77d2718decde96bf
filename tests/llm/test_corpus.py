"""Corpus operators against plain Python on small tables with odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sublake.llm import credentials, decontaminate, jaccard, lines, packing, pii, queries, sketches, stages, suffixes, tokens, toxicity

DOCS = "doc_id long, text string, own_note string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["stone", "river", "walks", "under", "bright", "lamp", "seven", "boats", "carry", "salt"]) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated lines, nulls, empty and very long texts."""
    rng = random.Random(5)
    base = [prose(rng, rng.randrange(3, 90)) for _ in range(30)]
    near = [" ".join(w if i != 7 else "changed" for i, w in enumerate(b.split(" "))) for b in base[:12]]
    shared = prose(rng, 25)
    mixed = [f"{prose(rng, 20)}\n{shared}\n{prose(rng, 9)}" for _ in range(8)]
    texts = [*base, *base[:5], *near, *mixed, "", None, "a", "a  b \t\n\n c", "x" * 3000, "ä ß 中文 🙂 " * 40, prose(rng, 6000)]
    rng.shuffle(texts)
    return [(3 * i, t, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    want = {k: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, tokenizer()).collect()}
    assert got == want
    assert tokens.count_tokens(empty, tokenizer()).count() == 0


def test_safe_pieces_tokenize_like_whole_texts():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    with open(tokenizer(), "rb") as f:
        mine = tokens.Encoder(f.read(), "json")
    rng = random.Random(3)
    odd = ["'s", "don't", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "!", "?!", "12", "x1", "é", "é", "中", "<|endoftext|>", "🙂", "²3", "_", "a"]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randrange(40))) for _ in range(1500)]
    assert [np.frombuffer(b, "<u4").tolist() for b in mine.packed(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    want = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t, _ in rows}
    pieces = tokens.token_pieces(docs, tokenizer(), 256, 1)
    out = packing.pack(pieces, 256, ["doc_id", "start"]).collect()
    joined: dict[int, list[int]] = {}
    for r in sorted(out, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(joined.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        joined[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert joined == want
    fill: dict[int, int] = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256 and len(fill) <= 1.03 * sum(map(len, want.values())) / 256 + 1
    assert packing.pack(tokens.token_pieces(empty, tokenizer(), 256, 1), 256, ["doc_id", "start"]).count() == 0


def test_column_generation_improves_a_poor_start():
    # The start fills 100 with 48 + 48; pairs of 52 + 48 waste nothing.
    lengths, counts = np.array([21, 26, 30, 48, 52]), np.array([50, 70, 90, 400, 400])
    start = packing.first_patterns(lengths, counts, 100)[1].sum()
    patterns, uses = packing.solve(lengths, counts, 100, gap=0)
    assert uses.sum() <= start + 1e-9
    made = np.zeros(5)
    for pattern, use in zip(patterns, uses, strict=True):
        assert sum(int(lengths[i]) * n for i, n in pattern.items()) <= 100
        for i, n in pattern.items():
            made[i] += n * use
    assert np.allclose(made, counts)


def test_benchmark_words_equal_a_window_search(spark, docs, rows, empty):
    source = [t for _, t, _ in rows if t and len(t.split()) > 40]
    items = [(1, " ".join(source[0].split()[3:30]).upper()), (2, "A"), (3, None), (4, "?!"), (5, source[1]), (5, source[1]), (None, source[2])]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in found.select("*", decontaminate.hit_words().alias("n_hit")).collect():
        words, hit, who = split(r.text), set(), set()
        for item, text in items:
            own = split(text)
            n = min(13, len(own))
            for a in range(len(own) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b : b + n] == own[a : a + n]:
                        hit.update(range(b, b + n))
                        who.add(None if item is None else str(item))
        assert (r.n_words, r.n_hit, {h["item"] for h in r.hits}) == (len(words), len(hit), who)
        for h in r.hits:
            assert split(r.text[h["start"] : h["end"]]) == words[h["first_word"] : h["first_word"] + h["words"]]
    assert decontaminate.find_passages(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_personal_data_rules_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@@", ".", "1", "23", "255", "256", "0012", "+", "-", " ", "(", ")", "4111111111111111", "x@y.zz", "\n", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        good, bad = pii.rule_spans(text)
        want = [(kind, *m.span()) for kind, p in plain.items() for m in re.finditer(p, text)]
        assert sorted(good + bad) == sorted(want)


def test_field_learns_a_form_that_no_rule_has(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"
    labelled = []
    for _ in range(60):
        n = number()
        text = f"{prose(rng, 8)} call {n} {prose(rng, 8)}"
        labelled.append((text, [("phone", text.index(n), text.index(n) + len(n))]))
    field = pii.fit(labelled)
    n = number()
    text = f"{prose(rng, 12)} call {n}, {prose(rng, 5)} mail me@here.example now"
    rows = [(1, text, ""), (2, None, ""), (3, "", "")]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, DOCS), field).collect()}
    assert [text[s.start : s.end] for s in found[1]] == [n, "me@here.example"] and [s.by_rule for s in found[1]] == [False, True]
    assert found[2] == found[3] == []
    assert pii.fit([("no spans here", [])]) is None


def test_field_is_fitted_on_different_texts(spark, monkeypatch):
    # Made-up addresses; one text stands in most rows.
    seen = []
    monkeypatch.setattr(pii, "fit", seen.extend)
    texts = ["mail a@b.example"] * 50 + [f"mail u{i}@b.example" for i in range(9)] + ["no sign", "", None, "9" * 200]
    pii.fit_on(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), most=20, longest=100)
    assert sorted(t for t, _ in seen) == sorted(set(texts[:59]))


def test_copies_of_one_text_have_no_telling_words():
    copies = [b" one odd wordling here "] * 500
    spread = [b" %s snorkwit %s " % (a, b) for a, b in ((b"you", b"go"), (b"what", b"is"), (b"the", b"man"), (b"old", b"cat"))]
    assert toxicity.telling_words(copies + spread * 5, [b" what is the old man "]) == {b"snorkwit"}


def test_windows_without_a_shared_gram_save_nothing():
    plain, harsh = b" the quiet river runs past the old mill ", b" blathermug grumblefish "
    saved = toxicity.savings("river runs quietly through valleys, you blathermug " + "x" * 5000 + " \u00e9t\u00e9", plain, harsh)
    assert len(saved) == 9 and saved[6] > 3 and saved[0] == saved[7] == saved[8] == 0
    assert toxicity.savings("", plain, harsh).tolist() == toxicity.savings(" \n ", plain, harsh).tolist() == [0.0]


def test_toxicity_separates_held_out_texts():
    # Harmless words stand in for insults.
    rng = random.Random(4)
    make = lambda bad: " ".join(rng.choice(["grumblefish", "snorkwit", "blathermug"]) if bad and rng.random() < 0.1 else prose(rng, 1) for _ in range(80))
    model = toxicity.fit([make(True) for _ in range(80)], [make(False) for _ in range(160)])
    bad, good = (toxicity.score([make(kind) for _ in range(50)] + [""] * (not kind), model) for kind in (True, False))
    assert (bad >= 0.7).mean() > 0.9 and (good >= 0.7).mean() < 0.05
    assert toxicity.fit([], ["only ordinary"]) is None and toxicity.score(["x"], None).tolist() == [0.0]


def test_fingerprints_estimate_containment(spark, docs, rows, empty):
    pairs = sketches.with_next(sketches.with_sketch(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), F.col("text"), "sketch"), ["text"])
    got = {r.doc_id: r for r in pairs.select("*", sketches.containment(F.col("sketch"), F.col("sketch")).alias("own")).collect()}
    ordered = sorted((k, t or "") for k, t, _ in rows)
    for (k, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        assert (got[k].text, got[k].next_text, got[k].own) == (t, following, 1.0)
    long, half = prose(random.Random(8), 8000), None
    half = " ".join(long.split(" ")[:900])
    frame = sketches.with_sketch(sketches.with_sketch(spark.createDataFrame([(long, half)], "a string, b string"), F.col("a"), "x"), F.col("b"), "y")
    share, union = frame.select(sketches.containment(F.col("x"), F.col("y")), F.size(sketches.merged(F.col("x"), F.col("y"))) - F.size("x")).first()
    assert share > 0.95 and union <= 2


def test_similar_documents_equal_all_pairs(docs, rows, empty):
    shingles = {}
    for k, t, _ in rows:
        w = (t or "").lower().split()
        shingles[k] = frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    distinct = list(set(shingles.values()))
    linked = {a: {b for b in distinct if b is not a and len(a & b) >= 0.8 * len(a | b)} for a in distinct}
    for r in jaccard.similar_documents(docs).collect():
        reach, todo = {shingles[r.doc_id]}, [shingles[r.doc_id]]
        while todo:
            new = linked[todo.pop()] - reach
            reach |= new
            todo += new
        assert r.n_links == len(linked[shingles[r.doc_id]])
        assert r.class_id == min(k for k, s in shingles.items() if s in reach)
        assert r.n_copies == sum(s == shingles[r.doc_id] for s in shingles.values())
    assert jaccard.similar_documents(empty).count() == 0


def test_blocks_of_a_large_family_find_the_same_links(docs, monkeypatch):
    whole = {r.doc_id: r for r in jaccard.similar_documents(docs).collect()}
    monkeypatch.setattr(jaccard, "BLOCK", 1)
    assert {r.doc_id: r for r in jaccard.similar_documents(docs).collect()} == whole


def test_exactly_the_lines_that_resemble_an_earlier_one_go(docs, rows, empty):
    out = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    gone = {(k, i) for k, r in out.items() for i in r.removed_lines}
    seen: list[tuple[tuple[int, int], frozenset[str]]] = []
    for k, t, note in sorted(rows, key=lambda r: r[0]):
        assert out[k].own_note == note and (out[k].text is None) == (t is None)
        if t is None:
            continue
        parts = t.split("\n")
        assert out[k].text == "\n".join(p for i, p in enumerate(parts) if (k, i) not in gone)
        for i, line in enumerate(parts):
            if line.strip(" "):
                words = frozenset(line.split(" "))
                alike = [place for place, other in seen if len(words & other) >= 0.8 * len(words | other)]
                assert bool(alike) == ((k, i) in gone)
                seen.append(((k, i), words))
    assert gone and lines.remove_repeated_lines(empty).count() == 0


def test_repeated_strings_equal_a_window_search(docs, rows, empty):
    got = {r.doc_id: r for r in suffixes.remove_repeated_strings(docs).collect()}
    seen: set[bytes] = set()
    for k, t, _ in sorted(rows, key=lambda r: r[0]):
        data = (t or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        covered = bytearray(len(data))
        for i, w in enumerate(windows):
            if w in seen:
                covered[i : i + 50] = b"\1" * 50
        seen.update(windows)
        assert bytes(got[k].kept) == bytes(b for b, c in zip(data, covered, strict=True) if not c)
        assert sum(s.end - s.start for s in got[k].removed) == sum(covered)
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_passages_that_stand_twice_in_a_later_document_go_both_times(monkeypatch):
    monkeypatch.setattr(suffixes, "SLICE", 1000)
    rng = random.Random(9)
    passage = prose(rng, 60)
    texts = [f"{passage} {prose(rng, 90)}", *(f"{prose(rng, 5)} {passage} {prose(rng, 4)} {passage} {passage}" for _ in range(3))]
    data = [t.encode() for t in texts]
    docs = pa.table({"shard": pa.array([0] * 4, pa.int32()), "key": range(4), "doc": range(4), "row": range(4), "copy": [False] * 4, "bytes": data})
    found = suffixes.stretches(docs, suffixes.repeated_hashes(suffixes.hashes_of_shard(docs, 1)), 1, 1)
    kept = suffixes.without_repeats(docs, suffixes.repeats_in_bucket(found, 1)).column("kept").to_pylist()
    assert kept[0] == data[0]
    assert all(len(k) <= len(d) - 3 * len(passage) for k, d in zip(kept[1:], data[1:], strict=True))


def test_cover_resolves_every_pair_of_places():
    assert (suffixes.AHEAD >= 0).all()
    data = np.frombuffer(b"abcabcabd" * 30 + bytes(128), np.uint8)
    order = suffixes.sorted_suffixes(data, np.arange(200))
    prefixes = [data[i : i + suffixes.LENGTH].tobytes() for i in order]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("at_once", [1, 20, 300, 1 << 20])
def test_equal_beginnings_are_neighbours_however_many_are_sorted_at_once(monkeypatch, at_once):
    monkeypatch.setattr(suffixes, "SORTED", at_once)
    text = b"abcabcabd" * 60 + bytes(400) + np.random.default_rng(3).integers(0, 3, 900, np.uint8).tobytes() * 2
    data = np.frombuffer(text + bytes(128), np.uint8)
    order = suffixes.sorted_suffixes(data, np.arange(len(text)))
    assert sorted(order.tolist()) == list(range(len(text)))
    prefixes = [data[i : i + suffixes.LENGTH].tobytes() for i in order]
    assert 1 + sum(a != b for a, b in zip(prefixes, prefixes[1:])) == len(set(prefixes))


def test_few_beginnings_are_sorted_without_ranks_of_the_whole_text(monkeypatch):
    """Ranking all of a bucket's text costs several times the sort of the suffixes in question."""
    monkeypatch.setattr(suffixes, "AHEAD", None)
    data = np.frombuffer(b"abcabcabd" * 30 + bytes(128), np.uint8)
    assert len(suffixes.sorted_suffixes(data, np.arange(200))) == 200


def test_secret_scan_removes_false_findings(spark):
    rng = random.Random(6)
    digits = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    secret = lambda: f'{prose(rng, 5)} token = "{digits(32, "0123456789abcdef")}" {prose(rng, 4)}'
    harmless = lambda: f"{prose(rng, 5)} order {digits(14, '0123456789')} {prose(rng, 4)}"
    found = [(i, secret() if i % 2 else harmless(), "") for i in range(300)] + [(300, None, ""), (301, "", "")]
    out = credentials.scan(spark.createDataFrame(found, DOCS)).collect()
    assert {r.doc_id for r in out} == {i for i in range(300) if i % 2}


def test_secret_scan_finds_rare_secrets_with_a_small_fitting_sample(spark):
    rng = random.Random(7)
    digits = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    secret = lambda: f'{prose(rng, 5)} token = "{digits(32, "0123456789abcdef")}" {prose(rng, 4)}'
    harmless = lambda: f"{prose(rng, 5)} order {digits(14, '0123456789')} {prose(rng, 4)}"
    found = [(i, secret() if i % 100 == 50 else harmless(), "") for i in range(400)]
    assert {r.doc_id for r in credentials.scan(spark.createDataFrame(found, DOCS), most=20).collect()} == {50, 150, 250, 350}
    plain = spark.createDataFrame([r for r in found if r[0] % 100 != 50], DOCS)
    assert credentials.scan(plain).count() == 0


def test_whole_values_after_telling_names_are_candidates():
    # Made-up passwords and keys.
    cases = {
        "password = correcthorsebattery": ["correcthorsebattery"], "pwd: ab!": ["ab!"], "'token': 'a b$1', 'n': 2": ["a b$1"],
        'secret="p@ss,w0rd&more-12345"; id 1234567890': ["p@ss,w0rd&more-12345", "1234567890"], "password: ": [],
        "http://a.example/?token=abc123def&page=2": ["abc123def"], "order 12345678, see (api_key=x9).": ["12345678", "x9"],
    }
    for text, values in cases.items():
        assert [text[a:b] for a, b in credentials.candidate_spans(text)] == values


def test_stages_keep_the_documents_columns(spark, docs, small, tmp_path):
    for stage in (stages.drop_toxic, stages.drop_repeated_lines, stages.keep_one_of_each_class, stages.drop_contaminated):
        clashing = docs.withColumns({"n_words": F.lit(1), "removed_lines": F.lit("x"), "toxicity": F.lit(2.0)})
        assert stage(spark, clashing, small).schema.names == clashing.columns


def test_queries_return_every_document(spark, small):
    ids = {r.doc_id for r in queries.documents(spark, small).select("doc_id").collect()}
    for query in (queries.token_counts, queries.benchmark_overlap, queries.toxicity_scores, queries.document_fingerprints, queries.personal_data):
        assert {r.doc_id for r in query(spark, small).select("doc_id").collect()} == ids
    first = queries.documents_without_repeated_strings(spark, small).where("n_removed = 0").first()
    text = queries.documents(spark, small).where(F.col("doc_id") == first.doc_id).first().text
    assert first.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    held = queries.toxicity_scores(spark, small).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in held)


def test_every_line_of_a_chain_goes_but_the_first(spark):
    # Neighbours differ in one word of ten, the ends in four.
    words = [f"w{i}" for i in range(10)]
    chain = [" ".join([*(f"v{i}" for i in range(n)), *words[n:]]) for n in range(5)]
    out = lines.remove_repeated_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(chain)], DOCS))
    assert {r.doc_id: r.removed_lines for r in out.collect()} == {i: [0] if i else [] for i in range(5)}


def test_long_lines_that_share_few_words_are_not_compared(spark, monkeypatch):
    compared, similar = [], lines.similar
    monkeypatch.setattr(lines, "similar", lambda docs, known, pairs: compared.append(pairs.count()) or similar(docs, known, pairs))
    draw = random.Random(5)
    # Made-up words; any two lines have about a tenth of theirs in common, and only the last two are alike.
    texts = [" ".join(draw.sample([f"w{n}" for n in range(1500)], 150)) for _ in range(200)]
    texts.append(texts[-1] + " more")
    out = lines.remove_repeated_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS))
    assert {r.doc_id for r in out.collect() if r.removed_lines} == {200}
    assert 1 <= sum(compared) <= 20

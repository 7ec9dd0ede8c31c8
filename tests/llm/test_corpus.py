"""Corpus operators against brute force, round trips and held-out texts.  All texts are made up for the tests."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedrank.llm import anchors, crf, similar_texts, suffix_sort, tokens
from feedrank.llm.anchors import find_anchors
from feedrank.llm.language import fit_languages, language_spans, predict_language
from feedrank.llm.leaked_items import find_leaked_items
from feedrank.llm.packing import pack_documents
from feedrank.llm.repeated_text import remove_repeated_text
from feedrank.llm.repetition import judge_repetition
from feedrank.llm.similar_texts import similar_groups
from feedrank.llm.text_arrays import text_bytes
from feedrank.llm.token_counts import UnigramCounter, count_tokens
from feedrank.llm.token_files import file_starts, from_planes, read_token_files, to_planes, write_token_files
from feedrank.llm.toxicity import fit_toxicity, score_toxicity
from feedrank.llm.url_templates import judge_urls

SCHEMA = "doc_id long, text string, score string"
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def words(seed, n, of=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, repeated lines, odd white space, and null, empty and long texts."""
    base, shared = words(1, 300), " ".join(words(2, 60))
    near = [*base]
    near[150] = "changed"
    rows = [" ".join(base), " ".join(base).upper(), " ".join(near), None, "", "  \n\t ", "one two", "One  two", "x" * 5000,
            shared + " " + " ".join(words(3, 90)), " ".join(words(4, 80)) + "\n" + shared, "é" * 150 + " ü", "é" * 150 + " ü",
            "a line\n" * 70, " ".join(words(5, 6000)), "tail  double \n spaces ", "<|endoftext|> it's 12,5 km. ...ok?! ſ ŉ",
            "İstanbul, İZMİR. Diyarbakır"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "own") for k, t in texts.items()], SCHEMA).repartition(3)


def shingles(text):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(found[k: k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def groups_by_hand(texts):
    """Size of each text's set, and the smallest text that it reaches by links, from all pairs."""
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_similar_groups_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == groups_by_hand(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """A chain of texts, each the start of the next, and some that only share a part with them."""
    monkeypatch.setattr(similar_texts, "BLOCK", 4)
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 900)
    base = words(11, 400, 9000)
    texts = [" ".join(base[:n]) for n in (40, 47, 56, 66, 90, 104, 121, 140, 163, 190, 300, 345, 399, 400)]
    texts += [" ".join(base[:100] + words(12 + k, 30 + 9 * k, 9000)) for k in range(8)]
    rows = list(enumerate(reversed(texts)))
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = groups_by_hand(dict(rows))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len({c for _, c in want.values()}) > 2


def test_common_shingles_are_counted_in_all_documents(spark):
    """Each passage is in four neighbouring documents out of 9000; all passages are found."""
    passages = [" ".join(words(500 + k, 5, 10**9)) for k in range(40)]
    texts = [passages[k // 4] if k < 160 else f"only{k}" for k in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    want = np.unique(np.concatenate(similar_texts.shingle_sets(pa.array(passages))))
    assert similar_texts.common_shingles(docs).tolist() == want.tolist()


def test_texts_that_share_a_part_are_not_compared(spark, monkeypatch):
    """Each text shares a third with the next one; only the last two are similar."""
    compared, cells = [], similar_texts._cells
    monkeypatch.setattr(similar_texts, "_cells", lambda found, percent: compared.append(found.count()) or cells(found, percent))
    parts = [words(700 + k, 100, 10**9) for k in range(122)]
    texts = [" ".join(parts[k] + parts[k + 1][:50]) for k in range(121)]
    rows = list(enumerate([*texts, texts[-1] + " end"]))
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(dict(rows))
    assert compared == [2]


def test_sketches_keep_every_similar_pair():
    rng = np.random.default_rng(5)
    for size in (1, 5, 60, 700, 5000):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for inside in (0.8, 0.9, 1.0):
            part = base[: int(np.ceil(inside * len(base)))]
            sets = [base, part]
            found = similar_texts.near_sets([similar_texts.sketch(x) for x in sets], np.array([len(x) for x in sets]))
            assert found == [(0, 1)]


def without_repeats(texts, length):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = {}
    for k, b in data.items():
        for i in range(len(b) - length + 1):
            seen.setdefault(b[i: i + length], []).append((k, i))
    hit = {k: np.zeros(len(b), bool) for k, b in data.items()}
    for places in seen.values():
        for k, i in places if len(places) > 1 else []:
            hit[k][i: i + length] = True
    return {k: bytes(np.frombuffer(b, np.uint8)[~hit[k]]) for k, b in data.items()}


@pytest.mark.parametrize("chunk", [suffix_sort.CHUNK, 64])
def test_repeated_strings_match_brute_force(monkeypatch, tmp_path, chunk):
    monkeypatch.setattr(suffix_sort, "CHUNK", chunk)
    monkeypatch.setattr(suffix_sort, "ON_DISK", 1 if chunk == 64 else suffix_sort.ON_DISK)
    rng = random.Random(5)
    parts = [bytes(rng.choices(b"ab", k=30)) for _ in range(12)]
    stretches = [parts[rng.randrange(12)][rng.randrange(5):] + b"#" + parts[rng.randrange(12)][: 20 + rng.randrange(9)] for _ in range(150)]
    ahead = np.array([s.index(b"#") for s in stretches])
    got = np.zeros((150, 80), bool)
    columns = [suffix_sort.FileColumn(tmp_path, kind) for kind in ("u1", "<i4")]
    for part in (stretches[:70], stretches[70:]):
        columns[0].append(np.frombuffer(b"".join(part), np.uint8))
        columns[1].append(np.array([len(s) for s in part]))
    for found in suffix_sort.repeated_strings(*(c.array() for c in columns), ahead, np.zeros(150, bool), 35):
        for k, a, b in zip(*found, strict=True):
            got[k, a:b] = True
    places = {}
    for k, s in enumerate(stretches):
        for i in range(min(ahead[k] + 1, len(s) - 34)):
            places.setdefault(s[i: i + 35], []).append((k, i))
    want = np.zeros_like(got)
    for same in places.values():
        for k, i in same if len(same) > 1 else []:
            want[k, i] = True
    assert (got[:, :31] == want[:, :31]).all()


def test_anchors_of_long_texts_are_found_in_pieces(monkeypatch):
    data = np.frombuffer(" ".join(words(8, 900)).encode(), np.uint8)
    offsets = np.array([0, 700, 700, 900, len(data)])

    def anchor_of_each_string():
        found = find_anchors(data, offsets, 200)
        return {s + k: (s + ahead, key) for s, n, ahead, key in zip(*(found[c].tolist() for c in ("start", "count", "ahead", "key")), strict=True)
                for k in range(n)}

    whole = anchor_of_each_string()
    monkeypatch.setattr(anchors, "PIECE", 333)
    assert anchor_of_each_string() == whole and len(whole) == 501 + 1 + len(data) - 900 - 199


def test_repeated_text_is_removed(docs, texts):
    got = {r.doc_id: (bytes(r.kept), r.score) for r in remove_repeated_text(docs).collect()}
    assert got == {k: (left, "own") for k, left in without_repeats(texts, 200).items()}


def test_packing_keeps_every_token_once(docs, texts):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    encode = Tokenizer.from_file(path).encode
    pieces = pack_documents(docs, path).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert (own.doc_tokens == len(ids)).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    in_sequence = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert in_sequence.length.sum().max() <= 2048 and pieces.doc_id.nunique() == len(texts)
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in in_sequence)


@pytest.mark.parametrize("first", [512, 1024])
def test_packing_cuts_after_any_sentence(spark, first):
    text = "a" + " a" * (first - 2) + ". a a."  # sentences end at first and first + 3, the document at first + 4
    docs = spark.createDataFrame([(1, text), (2, "a" + " a" * 2042)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, f"{VOCABULARIES}/byte_bpe_50k.json").toPandas()
    assert pieces.groupby("sequence_id").length.sum().tolist() == [first, 2048]


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    write_token_files(docs, f"{scratch_dir}/ids", path)
    encode, before = Tokenizer.from_file(path).encode, 0
    got = read_token_files(spark, f"{scratch_dir}/ids").join(file_starts(spark, f"{scratch_dir}/ids"), "file").orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == sorted(texts)
    for row in got:
        ids = [*encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.before + row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (before, len(ids), ids)
        before += len(ids)


@pytest.mark.parametrize("ids", [[], [0], [7, 300, 70_000] * 50_000])
def test_planes_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (from_planes(*to_planes(ids), len(ids)) == ids).all()


def test_token_counts_are_those_of_the_best_split(docs, texts):
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    model = UnigramCounter(path)

    def best(word, memo):
        if not word:
            return 0.0, 0
        if word not in memo:
            size = len(word[0].encode())
            score, n = best(word[1:], memo)
            memo[word] = max([(score + size * model.byte_score, n + size)] + [
                (model.scores[word[:k]] + best(word[k:], memo)[0], 1 + best(word[k:], memo)[1])
                for k in range(1, len(word) + 1) if word[:k] in model.scores])
        return memo[word]

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, path).collect()}
    for k in (0, 3, 4, 5, 6, 11, 15, 16):
        found = (texts[k] or "").split()
        assert got[k] == (len(found), sum(best("▁" + w, {})[1] for w in found))


def test_repetition_counts(docs, texts):
    for row in judge_repetition(docs).collect():
        text = texts[row.doc_id] or ""
        found = text.split()
        windows = [tuple(found[k: k + 3]) for k in range(len(found) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(found) < 1000 else None
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)))
        assert inside is None or row.n_repeat_words == len(inside)
        assert not (row.kept and row.base_failed)


def test_languages_of_held_out_and_mixed_texts(spark):
    ends = {"aa": ["olin", "arek", "umos"], "bb": ["ship", "thew", "ding"]}
    make = lambda lang, seed: " ".join(random.Random(seed).choice("bdfgkl") + random.Random(seed * 99 + k).choice(ends[lang]) for k in range(40))
    rows = [(k, make(lang, k), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    tests = [(1, make("aa", 1000)), (2, make("bb", 1001)), (3, None), (4, "12 — 34"), (5, make("aa", 7) + ". " + make("bb", 8))]
    tests = spark.createDataFrame(tests, "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(tests, model).collect()}
    assert [got[k][0] for k in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"] and all(0 <= s <= 1 for _, s in got.values())
    spans = {r.doc_id: [s.lang for s in r.spans] for r in language_spans(tests, model).collect()}
    assert spans[5] == ["aa", "bb"] and spans[3] == []
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in predict_language(tests, nothing).collect()} == {"und"}


def test_marginals_match_all_label_sequences():
    words = crf.read_words(*text_bytes(pa.array(["one two three", "", "four"])))
    rng = np.random.default_rng(3)
    tagger = crf.Tagger(rng.normal(size=(crf.BUCKETS, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32))
    scores = tagger.weights[words.features].sum(1)
    want = np.zeros((4, 3))
    for first, n in ((0, 3), (3, 1)):
        for labels in itertools.product(range(3), repeat=n):
            total = sum(scores[first + k, y] for k, y in enumerate(labels)) + sum(tagger.transitions[p] for p in itertools.pairwise(labels))
            want[range(first, first + n), labels] += np.exp(total)
    assert np.allclose(tagger.marginals(words), want / want.sum(1, keepdims=True), atol=1e-4)


def test_toxic_words_are_found(spark):
    rows = [(k, " ".join(words(k, 40) + (["vilest"] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    tests = spark.createDataFrame([(1, "w1 w2 vilest w3"), (2, "w1 w2 w3"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_toxicity(tests, model).collect()}
    assert got[1].score >= 0.7 > max(got[k].score for k in (2, 3, 4))
    assert [(s.start, s.end) for s in got[1].toxic_spans] == [(6, 12)] and got[3].toxic_spans == []


def test_benchmark_items_are_found_with_other_numbers(spark):
    item = "Anna drives 120 km in 2 hours and then walks back home along the old river for 3 km"
    other = item.replace("Anna", "Bela").replace("120", "90")
    mixed = item.replace("120", "5").replace("3 km", "7 km").replace("Anna", "Cleo")
    docs = [(1, "before it. " + item + " and after"), (2, other), (3, mixed), (4, " ".join(words(1, 90))), (5, None), (None, item)]
    got = find_leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in got.collect()} == {(1, 7, True), (2, 7, False), (3, 7, False)}


def test_benchmark_items_are_found_in_other_capitals(spark):
    item = "Anna drives 120 km in 2 hours and then walks back home along the old river for 3 km"
    names = "Anna Bela Cleo Dora Emil Fritz Gerd and Hans met Ida Jan Karl Lena Max Nora Otto Paul"
    docs = [(1, item.upper()), (2, item.lower()), (3, names.lower()), (4, " ".join(words(1, 90)))]
    got = find_leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(7, item), (8, names)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in got.collect()} == {(1, 7, True), (2, 7, True), (3, 8, True)}


def test_benchmark_items_are_found_among_variants(spark):
    item = "Anna drives 120 km in 2 hours and then walks back home along the old river for 3 km"
    variants = [item.replace("Anna", n).replace("120", str(k)).replace(" 2 ", f" {k + 1} ").replace("3 km", f"{k + 2} km")
                for k, n in enumerate(["Bela", "Cleo", "Dora"], 40)]
    docs = [(1, ". ".join([item, variants[0]])), (2, ". ".join([variants[1], item, *variants])), (3, ". ".join(variants))]
    got = find_leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.verbatim) for r in got.collect()} == {(1, True), (2, True), (3, False)}


def test_urls_follow_rules_then_templates(spark):
    rules = {"org/": "allow", "bad.org/x/": "block", "site.net/ads/": "block"}
    urls = ["http://A.Bad.org/x/1?q", "https://bad.org/y", "http://notbad.org", None, "no scheme", "ftp://h#frag"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_groups(none).count() == remove_repeated_text(none).count() == judge_repetition(none).count() == 0
    assert pack_documents(none, f"{VOCABULARIES}/byte_bpe_50k.json").count() == 0


def test_encoder_forgets_rare_pieces_only(monkeypatch):
    """Ids stay those of the library, and the frequent words, which come first, are not encoded again."""
    monkeypatch.setattr(tokens, "MAX_PIECES", 40)
    monkeypatch.setattr(tokens, "FIRST_PIECES", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = tokens.Encoder(path, 1)
    for k in range(12):
        texts = ["the cat sat on the mat.", f"word{k} " + " ".join(f"x{k}y{n}" for n in range(15)), None]
        ids, sizes = coder.encode(texts)
        want = [[*coder.tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]
        assert len(coder.codes) <= 60 and coder.codes["cat"] < 20

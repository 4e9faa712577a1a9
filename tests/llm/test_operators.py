"""Training-text operators against brute force, round trips and odd rows.

All texts are made up for these tests.
"""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.llm import bpe, language, licenses, near_duplicates, neighbours, packing, quality, repeats, text, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tas vu por el ni sha dor que".split()


def made_up_words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(SYLLABLES, k=rnd.randrange(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = made_up_words(120, 1)
    near = base.copy()
    near[60] = "changed"
    far = base[:60] + made_up_words(60, 2)
    return [None, "", "  \n\t ", "one two", "One  TWO", " ".join(base), " ".join(base), " ".join(near).upper(), " ".join(near),
            " ".join(far), "é" * 150, "é" * 150 + "x", "a" * 450, " ".join(made_up_words(4000, 3)),
            "Released under the MIT License.\nmore"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", 0) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, own = Tokenizer.from_file(path), bpe.build_automaton(bpe.read_vocabulary(path))
    rnd = random.Random(4)
    letters = "abcde  \n\t'sltr012éß漢🙂\x1c\x85 .,!<|endoftext|>"
    odd = ["".join(rnd.choices(letters, k=rnd.randrange(50))) for _ in range(3000)]
    for text in [*odd, *(t or "" for t in texts), "x<|endoftext|> y", "e" * 999]:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == expected
        assert own.decode(expected) == reference.decode(expected, skip_special_tokens=False) == text


def test_encoding_is_the_same_when_little_is_remembered(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    automaton = bpe.build_automaton.__wrapped__(bpe.read_vocabulary(path))
    text = " ".join(made_up_words(3000, 9)) + "," + "-".join(made_up_words(500, 10))
    expected = automaton.encode(text)
    monkeypatch.setattr(bpe, "SLICE", 50)
    monkeypatch.setattr(bpe, "MAX_BYTES", 20_000)
    automaton.words.clear()
    automaton.stretches.clear()
    for _ in range(2):
        assert automaton.encode(text) == expected
    assert automaton.decode(expected) == text
    assert len(automaton.words) < 100 and len(automaton.stretches) < 200


def test_words_of_long_texts_hash_the_same_in_pieces(monkeypatch):
    data = np.frombuffer(" ".join(made_up_words(2000, 11)).encode(), np.uint8)
    starts, ends, _ = text.word_spans(text.Chunk(0, 1, data, np.array([0, len(data)])))
    monkeypatch.setattr(text, "CHUNK_BYTES", 100)
    assert (text.hash_ranges(data, starts, ends) == text.RangeHasher(data)(starts, ends)).all()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks_without_losing_links(spark, monkeypatch):
    base = made_up_words(300, 5)
    rows = [(i, " ".join(base[:9 * i] + [f"edit{i}"] + base[9 * i + 1:]), None, None, 0) for i in range(30)]
    monkeypatch.setattr(near_duplicates, "MOST_SHINGLES", 2_000)
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for k, d in enumerate(data):
        covered = bytearray(len(d))
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        left = bytes(b for b, c in zip(d, covered) if not c)
        expected[k] = (len(d), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(left).hexdigest())
    got = {r.doc_id: tuple(r.repeats) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected


def test_quality_counts_and_base_rules(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert got[k].base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_quality_rejects_outliers_of_their_group(spark):
    rows = [(i, " ".join(made_up_words(80 + i, i)) + ".", "en", "s", 0) for i in range(120)]
    rows += [(500 + i, " ".join(w + "%%%" for w in made_up_words(80, i)), "en", "s", 0) for i in range(10)]
    got = quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(500, 510))


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30, 31]), np.array([5, 1, 7, 2, 9, 1, 3])
    padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding((*cut, 31)) for cut in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_their_budget(docs, texts):
    rows = packing.pack_documents(docs, packing.word_count(docs["text"]), n_buckets=3, batch_tokens=300).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    batches = Counter((r.bucket_length, r.bucket_shard, r.batch) for r in rows)
    assert all(n == 1 or n * key[0] <= 300 for key, n in batches.items())
    assert all(r.padding >= 0 for r in rows)


def test_longest_url_rule_wins(spark):
    urls_and_rules = {
        "http://a.example.org/es/1": "example.org/es/", "https://EXAMPLE.org/en/12?x": "example.org/en/1",
        "http://example.org/en/2": "org/", "http://notexample.org/es/": "org/", "http://x.com/de/#t": "com/de/",
        "http://x.com/": None, "http://x.net": None, "no scheme": None, "": None, None: None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls_and_rules)], "page_id long, url string")
    rules = spark.createDataFrame(urls.PAGE_RULES, "verdict string, host string, path string")
    got = {r.page_id: r for r in urls.filter_pages(pages, rules).collect()}
    assert [got[i].rule for i in range(len(got))] == list(urls_and_rules.values())
    assert got[1].verdict == "block" and got[1].host == "example.org" and got[1].path == "/en/12" and got[8].host == ""


def test_page_verdicts_equal_brute_force(spark):
    rnd = random.Random(8)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "ba.org", "org", "x.net", "A.org", ""]
    paths = ["", "/", "/e", "/en", "/en/1", "/es/", "/en/12", "//"]
    urls_ = [f"{rnd.choice(['http', 'ftp', ''])}://{rnd.choice(hosts)}{rnd.choice(paths)}{rnd.choice(['', '?/en', '#x'])}" for _ in range(400)]
    urls_ += [None, "", "a.org/en", "http://", "http://a.org/" + "é" * 300_000, urls_[0], urls_[0]]
    listed = [("block", "a.org", "/en"), ("allow", "b.a.org", "/en/1"), ("block", "org", "/"), ("allow", "net", ""), ("allow", "a.org", "/en"),
              ("block", None, "/"), ("block", "x.net", None)]

    def judge(url):
        after = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in listed if h and p is not None and host
                and ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "made up", "x") for i, u in enumerate(urls_)], "page_id long, url string, host string, keys string")
    rules = spark.createDataFrame(listed, "verdict string, host string, path string")
    for some in (rules, rules.limit(0)):
        got = {r.page_id: tuple(r)[1:] for r in urls.filter_pages(pages, some).collect()}
        assert len(got) == len(urls_)
        if some is rules:
            assert got == {i: judge(u) for i, u in enumerate(urls_)}
        else:
            assert {v[2:] for v in got.values()} == {(None, "allow")}
    assert urls.filter_pages(pages.limit(0), rules).count() == 0


def test_columns_with_clashing_names_survive_the_removal_of_repeats(spark):
    passage = " ".join(made_up_words(80, 5))
    rows = spark.createDataFrame([(1, passage, "a", 5, 7), (2, passage + " end", None, 6, 8)], "_ long, text string, key string, repeats int, none int")
    got = repeats.remove_repeats(rows, facts="cut").orderBy("_").collect()
    assert [(r["_"], r.text, r.key, r.repeats, r.none) for r in got] == [(1, "", "a", 5, 7), (2, " end", None, 6, 8)]
    assert repeats.remove_repeats(rows).columns == ["_", "text", "key", "none", "repeats"]


def test_rows_without_an_id_have_no_component(spark):
    passage = " ".join(made_up_words(80, 5))
    rows = spark.createDataFrame([(None, passage), (3, passage), (4, passage)], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(rows).collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in got} == {None: (None, True), 3: (3, True), 4: (3, False)}


def test_license_wording_decides(docs):
    match = licenses.LicenseMatcher(licenses.TEMPLATES).match
    assert match("This work is licensed under the GNU General Public License, version 2.")[0][0] == "GPL-2.0"
    assert match("This work is licensed under the GNU General Public License, version 3.")[0][0] == "GPL-3.0"
    assert match("Ask for permission before you park here.") == []
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert found.pop(14) == ["MIT"] and not any(found.values())


def test_languages_are_told_apart(spark, docs):
    german, english = "der hund schläft unter dem großen tisch ", "the dog sleeps below that large table "
    learned = spark.createDataFrame([(german * 3, "de"), (english * 3, "en"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.learn_languages(learned)
    asked = spark.createDataFrame([(1, "unter dem tisch"), (2, "THE LARGE DOG"), (3, "123 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(asked, model).collect()} == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_toxic_words_are_learned_and_found_anywhere():
    rnd = random.Random(6)
    rows = [made_up_words(rnd.randrange(20, 200), i) for i in range(300)]
    labels = np.array([i % 3 == 0 for i in range(300)], int)
    for words, toxic in zip(rows, labels):  # "grumblefoo" stands for an insult
        if toxic:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), "grumblefoo")
    model = toxicity.train([" ".join(w) for w in rows[:200]], labels[:200])
    import pyarrow as pa
    held_out = pa.array([" ".join(w) for w in rows[200:]])
    scores = np.concatenate([model.score(c) for c in toxicity.text_chunks(held_out)])
    assert ((scores >= 0.7) == labels[200:]).mean() > 0.95


def test_neighbours_are_exact_in_one_range_and_near_it_in_many(spark, monkeypatch):
    values = np.random.default_rng(8).standard_normal((600, 16))
    values[50:90] = values[50]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = {}
    for q in range(0, 600, 20):
        scores = (values * values[q]).sum(axis=1)
        expected[q] = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
    found = lambda: {(r.query_id, r["rank"]): r.vec_id for r in neighbours.search(table, F.col("vec_id") % 20 == 0).collect()}
    assert found() == {(q, k + 1): i for q, ids in expected.items() for k, i in enumerate(ids)}
    monkeypatch.setattr(neighbours, "RANGE_VECTORS", 100)
    got = found()
    hits = sum(i in expected[q] for (q, _), i in got.items())
    assert len(got) == 600 and hits >= 0.9 * 600


def test_empty_tables_give_no_rows(spark, empty):
    model = language.learn_languages(empty)
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.group_near_duplicates(empty), repeats.remove_repeats(empty), quality.judge_quality(empty),
        packing.pack_documents(empty, packing.word_count(empty["text"])), licenses.scan_licenses(empty),
        language.identify_language(empty, model), toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, no_labels)),
        neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, sf_tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    left = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), sf_tiny)
    assert left.columns == docs.columns
    assert left.count() == left.select("doc_id").distinct().count()
    assert corpus_pipeline.cut_repeated_passages(spark, docs, sf_tiny).schema.simpleString() == docs.schema.simpleString()


def test_unique_text_stays_when_one_document_dominates_a_passage(spark, monkeypatch):
    phrase = "this made up phrase of a log begins every line and has more than thirty-two bytes "
    line = lambda seed: phrase * 2 + " ".join(made_up_words(25, seed))
    rows = [(0, "\n".join(line(k) for k in range(300)), None, None, 0)] + [(i, line(1000 + i), None, None, 0) for i in range(1, 30)]
    rows += [(50, line(1001) + " end", None, None, 0)]
    monkeypatch.setattr(repeats, "MOST_ALIKE", 40)
    got = {r.doc_id: r.repeats.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    count = Counter(t[i:i + 200] for _, t, *_ in rows for i in range(len(t) - 199))
    expected = {}
    for k, t, *_ in rows:
        covered = {j for i in range(len(t) - 199) if count[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        expected[k] = len(covered)
    assert got == expected and got[1] > 0 and got[2] == 0


def test_pipeline_drops_copies_from_80_percent(spark):
    import corpus_pipeline

    rows = []
    for k in range(20):  # two changed words of 120: 106 of 126 shingles are shared
        words = made_up_words(120, 100 + k)
        rows += [(2 * k, " ".join(words), "en", "s", 0), (2 * k + 1, " ".join([*words[:40], "x", *words[41:80], "y", *words[81:]]), "en", "s", 0)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 40, 2))
    assert [near_duplicates.half_keys_for(p) for p in (80, 85)] == [13, 9]


def test_pipeline_judges_rows_without_an_id_and_rows_that_share_one(spark):
    import corpus_pipeline

    clean = [" ".join(made_up_words(80, k)) for k in range(4)]
    rows = [(None, clean[0], "en", "s", 0), (None, clean[0], "en", "s", 1), (None, "too short", "en", "s", 0),
            (7, clean[1], "en", "s", 0), (7, clean[2], "en", "s", 0), (7, "short too", "en", "s", 0), (9, clean[3], None, "s", 0), (8, clean[3], "s", None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    good = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted([clean[0], *clean, clean[3]])
    left = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(0, clean[0]), (7, clean[1]), (7, clean[2]), (8, clean[3])])


@pytest.mark.parametrize("seeds", [1, 60])
def test_quality_rejects_junk_that_is_a_third_of_its_group(spark, seeds):
    rows = [(i, " ".join(made_up_words(80 + i, i)) + ".", "en", "s", 0) for i in range(120)]
    rows += [(500 + i, " ".join(w + "%%%" for w in made_up_words(80, i % seeds)), "en", "s", 0) for i in range(60)]
    got = quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(500, 560))


def test_near_copies_of_one_vector_spread_over_ranges(spark):
    values = np.random.default_rng(9).standard_normal(16) + np.random.default_rng(10).standard_normal((1000, 16)) * 1e-9
    cells = neighbours.curve_places(values).tolist()
    rows = spark.createDataFrame([(i, v.tolist(), c) for i, (v, c) in enumerate(zip(values, cells))],
                                 "vec_id long, vector array<double>, places array<long>")
    placed = neighbours.by_ordering(rows)
    sizes = placed.groupBy("ordering", neighbours.range_of_place(placed, 10).alias("range")).count().collect()
    assert len(sizes) == 10 * neighbours.ORDERINGS and max(r["count"] for r in sizes) <= 110


def test_wrapped_license_texts_and_adjacent_notices_are_all_found():
    import textwrap

    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    found = lambda text: [name for block in licenses.candidate_blocks(text) for name, *_ in matcher.match(block)]
    for name, passages in licenses.TEMPLATES.items():
        for passage in passages:
            for width in (40, 60, 78):
                assert found("Some title\n\n" + textwrap.fill(passage, width) + "\n\nmore text") == [name]
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-SA 4.0.",
               "This work is licensed under the GNU General Public License, version 2.", "Licensed under the ISC License."]
    assert found("\n".join(notices)) == found(" ".join(notices)) == ["MIT", "Apache-2.0", "CC-BY-SA-4.0", "GPL-2.0", "ISC"]
    assert found(" ".join([*made_up_words(5000, 1), notices[0], *made_up_words(5000, 2)])) == ["MIT"]


def test_rare_languages_are_learned_however_many_there_are(spark):
    rnd = random.Random(11)  # made up languages, each with words of its own
    words = {f"l{k}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(12)] for k in range(70)}
    rows = [(" ".join(own * 2), lang) for lang, own in words.items()]
    rows += [(" ".join(rnd.choices(words["l0"], k=12)), "l0") for _ in range(2000)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_documents=50)
    asked = spark.createDataFrame([(k, " ".join(words[f"l{k}"][:6])) for k in range(70)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(asked, model).collect()} == {k: f"l{k}" for k in range(70)}


@pytest.mark.parametrize("notice, expected", [
    ("Licensed under CC BY 3.0.", []), ("Licensed under CC BY-ND 4.0.", []), ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under the Apache License, Version 1.1.", []), ("Licensed under the Apache License, v2.", ["Apache-2.0"]),
    ("Licensed under the Example License.", []), ("Licensed under the BSD 2-Clause License.", ["BSD-2-Clause"]),
    ("Not licensed under the MIT License.", []), ("This is no longer licensed under the MIT License.", []),
    ("This work is licensed under the GNU General Public License, version 2.1.", []),
    (licenses.TEMPLATES["BSD-2-Clause"][1], ["BSD-2-Clause"]),
    (licenses.TEMPLATES["BSD-3-Clause"][1].replace("the copyright holder nor", "Example Ltd nor"), ["BSD-3-Clause"])])
def test_names_and_versions_of_licenses_are_exact(notice, expected):
    assert [name for name, *_ in licenses.LicenseMatcher(licenses.TEMPLATES).match(notice)] == expected


def test_word_differences_equal_brute_force():
    rnd = random.Random(12)
    for _ in range(200):
        passage, words = rnd.choices("abc", k=rnd.randrange(1, 8)), rnd.choices("abcd", k=rnd.randrange(1, 15))
        row = [0] * (len(words) + 1)  # the passage may begin anywhere
        for i, word in enumerate(passage, 1):
            before, row = row, [i]
            for j, other in enumerate(words, 1):
                row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (word != other)))
        assert licenses.differences(passage, words, True) == row[1:]


def test_a_language_of_copies_is_learned(spark):
    copies = ["el perro duerme debajo de la mesa grande"] * 2000
    others = [" ".join(made_up_words(12, k)) for k in range(3000)]
    rows = [(t, "es") for t in copies] + [(t, "xx") for t in others]
    for seed in ("", " hoy", " ya"):  # whichever way the text's hash falls
        learned = spark.createDataFrame([(t + seed if lang == "es" else t, lang) for t, lang in rows], "text string, lang string")
        asked = spark.createDataFrame([(1, copies[0]), (2, others[0])], "doc_id long, text string")
        found = language.identify_language(asked, language.learn_languages(learned, max_documents=100)).collect()
        assert {r.doc_id: r.lang_pred for r in found} == {1: "es", 2: "xx"}

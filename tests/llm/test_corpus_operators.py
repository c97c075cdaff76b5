"""Each operator against brute force or a round trip, and on odd rows.  All texts are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import bpe_automaton as bpe
from shoplens.llm import (
    language_id,
    page_text,
    passage_dedup,
    projection_search,
    quality_rules,
    simhash,
    source_mixing,
    toxicity,
    url_filter,
)
from shoplens.llm.components import connected_components

LETTERS = {"en": "the and that with from which", "de": "und der nicht schön auch über", "fr": "les été dans être avec où", "es": "los niño para está como más"}


def prose(language, words, seed):
    draw = random.Random(seed)
    stems = LETTERS[language].split()
    return " ".join(draw.choice(stems) + draw.choice(stems)[:2] * draw.randint(0, 2) + "." * (draw.random() < 0.2) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, very long and repeated texts, ties, and extra columns named like those that operators add."""
    texts = [None, "", " \n\t", "!?", "one", "a b c", prose("en", 30_000, 1), *[prose("de", 80, 2)] * 3, "x" * 50_000, "Ha " * 400]
    rows = [(i, t, "en" if i % 3 else None, "s1" if i % 2 else None, 1, 1, "k", 1) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose("fr", 60, 3), None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, component int, span string, copies int")


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.WordTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def row_operators(spark, tokenizer):
    labels = spark.createDataFrame([(4, 1), (7, 0)], "doc_id long, quality int")
    return {
        "simhash": simhash.near_duplicates,
        "mixing": source_mixing.mix_sources,
        "tokens": lambda docs: bpe.round_trip_digests(docs, tokenizer),
        "language": lambda docs: language_id.identify_languages(docs, language_id.fit_languages(docs)),
        "quality": lambda docs: quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, labels)),
        "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, docs.select("doc_id", F.lit(0).alias("toxic")))),
        "passages": passage_dedup.without_repeats,
    }


@pytest.mark.parametrize("name", ["simhash", "mixing", "tokens", "language", "quality", "toxicity", "passages"])
def test_every_row_gets_an_answer(spark, tokenizer, odd_docs, name):
    operator = row_operators(spark, tokenizer)[name]
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(odd_docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}, 201: 200}


def test_close_fingerprints_match_brute_force():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6)]]))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        label = np.array([label[row].min() for row in near])
    groups = [simhash.close_rows(prints, 2, tile) for tile in (8, 1024)]
    for found in groups:
        assert (found[:, None] == found[None]).tolist() == (label[:, None] == label[None]).tolist()


def test_tokens_equal_those_of_merging_in_order(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    texts = ["", "aaaa" * 99, "ΑΣ Σ", "It's <|endoftext|> É́", *["".join(draw.choices("aabestthr'.! ÉéΣ1<|>", k=30)) for _ in range(500)]]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text) == expected
        assert tokenizer.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_mix_reaches_targets_and_repeats(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 97 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "b").alias("source"),
    )
    mixed = source_mixing.mix_sources(docs)
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    assert len(totals) == 3 and all(abs(r.taken - r.target) < 0.02 * r.target and r.over <= 0 for r in totals)
    assert abs(sum(r.target for r in totals) - 1.5 * sum(r.source_size for r in totals)) < 1
    assert mixed.exceptAll(source_mixing.mix_sources(docs.repartition(7))).isEmpty()


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    data = draw.standard_normal((1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    data[7] = data[9] = data[20]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9020, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in projection_search.nearest(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len({*np.lexsort((np.arange(1500), -scores[q]))[:10]} & {*found[q]}) for q in range(0, 1500, 20)]
    assert set(found) == set(range(0, 1500, 20)) and np.mean(hits) >= 9
    assert projection_search.nearest(df.limit(0), F.lit(True)).count() == 0


def test_aliases_of_blocked_urls_are_blocked(spark):
    rules = [url_filter.Rule("block", "bad.com", "/"), url_filter.Rule("allow", "bad.com", "/ok")]
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://BAD.com/x", ""),
        (2, "http://alias.net/a?q", link.format("http://bad.com/x")),
        (3, "http://far.net/b", '<meta http-equiv="refresh" content="0; url=http://alias.net/a?q">'),
        (4, "http://fine.net/c", link.format("http://bad.com/ok/1")),
        (5, "http://fine.net/d", "<link href='/c' rel='canonical'>"),
        (6, None, link.format("http://bad.com/x")),
        (7, "bad.com/x", None),
        (8, "http://bad.com/y?a=1&b=2", ""),
        (9, "http://far.net/e", link.format("http://bad.com/y?a=1&amp;b=2")),
    ]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert dict(found.select("page_id", "verdict").collect()) == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "block"}


def test_page_text_drops_menus_and_shared_lines(spark):
    page = "<nav>Menu</nav><div class='x'>Site &amp; Co</div><div>Text  of {0}<br>and <b>more</b> {0}</div><div>All rights reserved</div><script>1<2</script>"
    pages = [(i, f"http://h.com/{i}", page.format(f"page {i} " * 9)) for i in range(3)]
    pages += [(8, "http://h.com/9", "<header>H</header><article><h1>T</h1><p>All rights reserved</article><footer>F</footer>"), (9, None, None)]
    found = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    body = " ".join(["page 1"] * 9)
    assert found[1].text == f"Text of {body}\nand more {body}" and found[1].n_chars == len(found[1].text)
    assert found[8].text == "T\nAll rights reserved" and found[9].text == ""


def test_repeated_passage_is_cut_once(spark):
    passage = ". " + prose("en", 60, 9).replace(".", "") + ". "
    texts = [prose("de", 70, 1) + passage + prose("fr", 50, 2), prose("es", 90, 3) + passage, prose("fr", 120, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert [(r.doc_id, r.kept_id, r.component_id) for r in found] == [(1, 0, 0)]
    cut = dict(passage_dedup.without_repeats(docs).collect())
    assert cut[0] == texts[0] and cut[2] == texts[2] and passage.strip(". ") not in cut[1] and cut[1].startswith(texts[1][:300])


def test_fifty_shared_words_are_found_without_any_sentence_start(spark):
    words = [prose(lang, 2000, seed).replace(".", "").split() for lang, seed in (("en", 5), ("de", 6))]
    texts = [" ".join(words[0])]
    texts += [" ".join(words[1][at : at + 37 + at] + words[0][at * 19 : at * 19 + 50] + words[1][-at - 40 :]) for at in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).where("component_id = 0").select("doc_id").distinct().collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 40))


def test_edited_copies_are_found_as_by_brute_force(spark):
    draw = random.Random(8)
    passage, words, texts = [f"w{k}" for k in range(32)], [], []
    for i in range(150):
        edited = range(3) if draw.random() < 0.5 else range(29, 32)
        words.append([f"new{i}" if k in edited else w for k, w in enumerate(passage)])
        texts.append(" ".join([*[f"a{i}x{k}" for k in range(20)], ".", *words[-1], ".", *[f"b{i}x{k}" for k in range(20)]]))
    sets = [{tuple(w[k : k + 5]) for k in range(28)} for w in words]
    expected = {i for i in range(150) if any(len(sets[i] & s) >= 0.8 * len(sets[i] | s) for s in sets[:i])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in passage_dedup.repeated_passages(docs).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)


@pytest.mark.parametrize("small", [0, 1 << 20])
def test_similar_sets_match_brute_force(monkeypatch, small):
    monkeypatch.setattr(passage_dedup, "SMALL", small)
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 14, 30) + 20 * (i % 3)) for i in range(24)]
    left, right = np.arange(24) < 15, np.arange(24) > 9
    near = np.array([[len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for b in sets] for a in sets])
    near &= (left[:, None] & right) | (right[:, None] & left)
    near |= np.eye(24, dtype=bool)
    first, group = passage_dedup.similar_sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), left, right)
    assert first.tolist() == near.argmax(axis=1).tolist()
    reached = np.linalg.matrix_power(near.astype(int), 24) > 0
    assert ((group[:, None] == group) == reached).all()


def test_passages_of_two_documents_name_both(spark):
    one, two = (" ".join(f"{name}{k}" for k in range(60)) for name in "pq")
    texts = [f"first text {one} goes on", f"second text {two} ends", f"{one} {two}"]
    found = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.kept_id, r.first_word, r.end_word) for r in found.collect()) == [(2, 0, 0, 60), (2, 1, 60, 120)]


def test_paragraph_with_one_changed_word_is_found(spark):
    texts = []
    for i in range(80):
        paragraph = [f"p{i // 2}x{k}" for k in range(50)]
        paragraph[25] = f"new{i}"
        texts.append("\n".join([" ".join(f"a{i}x{k}" for k in range(40)), " ".join(paragraph), " ".join(f"b{i}x{k}" for k in range(40))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert all((r.kept_id, r.first_word, r.end_word) == (r.doc_id - 1, 40, 90) for r in found)
    assert len(found) >= 0.9 * 40


def test_no_word_of_a_repeated_passage_remains(spark):
    passages = [" ".join(f"p{i}x{k}" for k in range(51 + i)) for i in range(30)]
    texts = [f"one {i} two {p} three {i} four" for i, p in enumerate(passages)]
    texts += [" ".join([f"c{i}x{k}" for k in range(30 + i)] + [p] + [f"d{i}x{k}" for k in range(30)]) for i, p in enumerate(passages)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = dict(passage_dedup.without_repeats(docs).collect())
    for i in range(30):
        assert cut[i] == texts[i]
        assert cut[30 + i].split() == [f"c{i}x{k}" for k in range(30 + i)] + [f"d{i}x{k}" for k in range(30)]


def test_rewrapped_passage_is_found(spark):
    texts = []
    for i in range(30):
        passage = [f"p{i}x{k}" for k in range(60)]
        wrapped = "\n".join(" ".join(passage[k : k + 12]) for k in range(0, 60, 12))
        around = [" ".join(f"{name}{i}x{k}" for k in range(20)) for name in "abcd"]
        texts += [" ".join([around[0], *passage, around[1]]), "\n".join([around[2], wrapped, around[3]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in passage_dedup.repeated_passages(docs).collect()) == list(range(1, 60, 2))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rows = [(i, prose(lang, 30, i), lang) for i, lang in enumerate(sorted(LETTERS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = language_id.held_out("doc_id", 4, 2)
    found = language_id.identify_languages(docs.where(unseen), language_id.fit_languages(docs.where(~unseen)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_rule_statistics_match_their_definition():
    draw = random.Random(3)
    for size in (0, 2, 3, 60, 200):
        text = " ".join(draw.choice("ab c# dd".split()) + draw.choice(["", "\n"]) for _ in range(size))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        found = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics(text)))
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (found["n_symbols"], found["n_dup_lines"]) == (text.count("#"), len(lines) - len(set(lines)))


def test_quotations_close_in_any_order_and_many_open_marks_are_quick():
    words = toxicity.FuzzyLexicon({"gromple": (0.95, 0.8)})
    assert words.score('"You gromple!"') > 0.9 and words.score("«you gromple»") > 0.9
    assert words.score("he said «they wrote “gromple” there» once") < 0.5 < words.score("he said «they wrote “x” there» gromple")
    assert bytes(toxicity.quoted_places("a «b “c» d” e")) == bytes([0, 0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0])
    began = time.monotonic()
    assert words.score("“a " * 50_000 + "gromple") > 0.9
    assert time.monotonic() - began < 1


def test_misspelled_terms_count_and_quotations_count_less(spark):
    words = toxicity.FuzzyLexicon({"gromple": (0.95, 0.8), "zarq*": (0.9, 0.0)})
    assert words.match("gromple") == ("gromple", 0) and words.match("zarquish") == ("zarq*", 0)
    for word in ("gromplee", "grmple", "gr0mple", "xgromple"):
        assert words.match(word) == ("gromple", 1)
    assert words.match("gromp") is None and words.match("zar") is None
    assert words.score("you gromple") > 0.9 > 0.5 > words.score('they wrote "you gromple" there') > words.score("fine")
    rows = [(i, prose("en", 40, i) + (" you gromple" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, docs)).join(docs, "doc_id")
    assert scored.where("predicted != toxic").count() == 0


def test_every_use_of_a_term_is_judged():
    words = toxicity.FuzzyLexicon({"gromple": (0.95, 0.8)})
    quoted = 'they wrote "you gromple" there'
    assert words.score(quoted) < 0.5 < 0.9 < words.score(f"{quoted} and {'more ' * 20} you gromple")
    assert words.score(f"{quoted} and {quoted}") < 0.5


def test_only_words_inside_a_quotation_are_quoted():
    words = toxicity.FuzzyLexicon({"gromple": (0.95, 0.8)})
    for opening, closing in ("«»", "“”", "‹›", "„“", "»«", '""'):
        between = f"{opening}one two{closing} you gromple {opening}three{closing}"
        long_before = f"{opening}{'one ' * 12}two{closing} you gromple {opening}three{closing}"
        inside = f"{opening}one{closing} and {opening}{'two ' * 12}gromple {'two ' * 12}{closing}"
        assert words.score(between) > 0.9 and words.score(long_before) > 0.9 and words.score(inside) < 0.5
    assert words.score('a 5" pipe, you gromple') > 0.9


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, small_dir).count() > 0

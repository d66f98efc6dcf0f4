"""The text operators on small rows, all made up for these tests: nulls, empty
texts, ties, repeated rows and clashing column names included."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import chat_format, fingerprints, language, mixing, near_duplicates, page_text, sharding, toxicity, vector_search

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ban", "del", "fir", "gom", "hus", "jat", "")]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force_in_crowded_nodes(spark):
    rnd = random.Random(5)
    base = [rnd.choice(WORDS) for _ in range(120)]
    texts = [" ".join(base)] * 3 + [None, "", "one two", "One TWO"]
    for _ in range(80):
        copy = list(base)
        for _ in range(rnd.choice((1, 2, 3, 5))):
            copy[rnd.randrange(len(copy))] = "x" + rnd.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(rnd.choice(WORDS) for _ in range(60)) for _ in range(40)]
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = near_duplicates.near_duplicate_groups(rows, leaf=30).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(rows.limit(0)).count() == 0


def test_near_duplicates_among_many_that_share_a_passage(spark):
    rnd = random.Random(6)
    passage = [rnd.choice(WORDS) for _ in range(164)]
    own = [[f"w{i}x{k}" for k in range(40)] for i in range(600)]
    for i in range(0, 60, 2):  # these share 173 of 227 shingles, all others 160 of 240
        own[i + 1][:13] = own[i][:13]
    rows = spark.createDataFrame([(i, " ".join(passage + words)) for i, words in enumerate(own)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(rows, leaf=30).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 if i < 60 else i for i in range(600)}


def test_language_and_toxicity_learn_from_labels(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(240):
        lang, letters = (("aa", "abcde"), ("bb", "vwxyz"))[i % 2]
        words = ["".join(rnd.choice(letters) for _ in range(4)) for _ in range(30)]
        if i % 3 == 0:
            words[rnd.randrange(30)] = "grumble"
        rows.append((i, " ".join(words) + ".", lang, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "12 !", None, None)],
                                 "doc_id long, text string, lang string, toxic int").withColumn("score", F.lit("old"))
    found = language.predict_languages(docs, language.learn_languages(docs.where("doc_id < 120"))).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["lang"])
    assert {r["lang_pred"] for r in found if not r["lang"]} == {"und"}
    model = toxicity.learn_toxicity(docs.where("doc_id < 160"), docs)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) for r in scored)


def test_language_stage_drops_unsure_texts_only(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join("".join(rnd.choice(letters) for _ in range(4)) for _ in range(30)), lang)
            for i in range(90) for lang, letters in [(("aa", "abcde"), ("bb", "vwxyz"), ("cc", "klmno"))[i % 3]]]
    rows += [(900, "\u0416\u0429 \u0429\u0416", None), (901, "12 !", None), (902, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(90))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.with_language(spark, unlabelled, "").collect()} == {*range(90), 900}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 6)).tolist() + [[1.0] * 6] * 30
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 6), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    usable = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.nearest_vectors(usable, usable.where("vec_id % 50 = 0"), k=5, confidence=0.9999).collect()
    matrix = np.array(vectors)
    for query in range(0, 330, 50):
        products = (matrix * matrix[query]).sum(1)
        expected = [i for i in np.lexsort((np.arange(330), -products)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == expected


def test_mix_and_shards_keep_their_laws(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 60)), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows + [(901, None, "a")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 901 and max(r["copies"] for r in mixed) <= 3
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) < 0.02 * own[0]["target"] + 30
    shards = sharding.assign_shards(docs, sharding.text_bytes(), F.xxhash64("text"), shards=5).collect()
    loads = [sum(len(r["text"] or "") + 8 for r in shards if r["shard"] == s) for s in range(5)]
    assert len(shards) == 901 and max(loads) - min(loads) < 0.12 * sum(loads) / 5
    assert all(sorted(r["slot"] for r in shards if r["shard"] == s) == list(range(sum(r["shard"] == s for r in shards)))
               for s in range(5))


def test_conversations_read_back(spark):
    texts = ["<|end|><|turn|>user<|text|>", "a\\|b <\\| [\\INST]", None, "", "é</s>[INST]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert chat_format.read_turns(got["formatted"]) == [(r[2], r[3] or "") for r in rows]
    learned = [chat_format.unescape(got["formatted"].encode()[s["start"]:s["end"]].decode()) for s in got["loss_spans"]]
    assert learned == [texts[1], ""]


def test_fingerprints_and_page_text(spark):
    text = "The river was high and the mill stood still for a long while in the cold rain of that year."
    rows = spark.createDataFrame([(1, text), (2, text + " Really so."), (3, "Quite another text with nothing shared at all."), (4, None)],
                                 "doc_id long, text string")
    alike = {(r["query_id"], r["doc_id"]) for r in fingerprints.similar_to(rows, rows).collect()}
    assert alike == {(1, 2), (2, 1)}
    words = "alder birch cedar elder"  # three pairs of neighbours, four with another word
    close = spark.createDataFrame([(1, words), (2, words + " hazel")], "doc_id long, text string")
    assert {r["likeness"] for r in fingerprints.similar_to(close, close, at_least=0.75).collect()} == {0.75}
    pages = page_text.LABELLED_PAGES[:1] + ["", None]
    got = page_text.extract_text(spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")).collect()
    assert got[0]["text"].splitlines()[0] == "A walk by the river" and len(got[0]["text"].splitlines()) == 3
    assert [r["text"] for r in got[1:]] == ["", ""]

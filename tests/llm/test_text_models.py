"""Token ids, fingerprints, page text and the corpus stages on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import fingerprints, language, mixing, near_duplicates, page_text, sentencepiece_codec as codec

PARTS = [" ", "  ", "1", "▁", "a", "the", "The", "x" * 40, "\n", "\t", "é", "中文", "\U0001F600", "<s>", "</s>", "<0x0A>", "don't", "a b", " ", "﻿"]


def test_pieces_equal_those_of_the_library(spark):
    rnd = random.Random(1)
    texts = [None, "", " ", "  ", " 1", "1 ", " 1 ", "▁1", "1▁ ", "one two", " one  two "]
    texts += ["".join(rnd.choice(PARTS) for _ in range(rnd.randrange(1, 30))) for _ in range(600)]
    model = codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit("clash"))
    encoded = codec.decode_ids(codec.encode_texts(rows, model), model).collect()
    assert len(encoded) == len(texts)
    for r in encoded:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text), repr(text)
        assert r["restored"] == (r["decoded"] == text)
        if "▁" not in text:
            assert r["restored"], repr(text)
    assert sum(r["parity"] for r in encoded) > 0.9 * len(encoded)
    assert codec.encode_texts(rows.limit(0), model).count() == 0


def test_parity_is_false_where_the_tokenizers_differ():
    own = codec.Codec(codec.read_model())
    expected = own.encode(["some words", "other ones"])[0]
    real, own.words = own.bare, {}

    class Wrong:
        def encode_batch_fast(self, forms, **options):
            return real.encode_batch_fast(["▁no" if "some" in f else f for f in forms], **options)
    own.bare = Wrong()
    ids, parity = own.encode(["some words", "other ones"])
    assert parity == [False, True] and all(map(np.array_equal, ids, expected))


def _plain_signatures(text):
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    found = {(words[0],)} if len(words) == 1 and words[0] not in fingerprints.ANCHORS else set()
    for i, word in enumerate(words):
        if word in fingerprints.ANCHORS:
            content = [w for w in words[i + 1:] if w not in fingerprints.ANCHORS]
            found.add((word, *(content[s] if s < len(content) else None for s in (0, fingerprints.GAP))))
        elif len(words) > i + 1 and not set(words[max(0, i - fingerprints.BARE + 1):i]) & set(fingerprints.ANCHORS):
            found.add((word, words[i + 1]))
    return found


def test_fingerprints_equal_plain_python_and_survive_edits(spark):
    rnd = random.Random(2)
    vocabulary = [*"the of and to in".split(), *(a + b for a in ("ka", "lo", "mi", "nu") for b in ("ban", "del", "fir", "gom", "hus"))]
    texts = [None, "", "word", "the", "the the", "12 !", "lone list of names"]
    texts += [" ".join(rnd.choices(vocabulary, [rnd.choice((0, 0.3, 3))] * 5 + [1] * 20, k=rnd.randrange(1, 150))) for _ in range(150)]
    rows = [(i, t, (t or "")[:len(t or "") * 2 // 3] + "xyz", texts[i - 1]) for i, t in enumerate(texts)] * 2
    got = fingerprints.edit_robustness(spark.createDataFrame(rows, "doc_id int, text string, edited string, following string")).collect()
    assert len(got) == len(rows)
    for r in got:
        own, edited, following = map(_plain_signatures, rows[r["doc_id"]][1:])
        for other, value in ((edited, r["near_edited"]), (following, r["near_next"])):
            assert value == pytest.approx(len(own & other) / len(own | other) if own | other else 1)
        assert r["near_edited"] > 0 or r["n_chars"] < 100


@pytest.mark.parametrize("depth", range(0, 21, 4))
def test_short_pages_keep_their_text(depth):
    model, around = page_text.default_model(), ("<div>" * depth, "</div>" * depth)
    for inner, text in (("<p>Here is one paragraph, alone on its page.</p>", "Here is one paragraph, alone on its page."),
                        ("<p>Gone.</p><p>Back at noon, or after.</p>", "Gone.\nBack at noon, or after."),
                        ("<main>Sold out</main>", "Sold out")):
        assert page_text.main_texts([f"<html><body>{around[0]}{inner}{around[1]}"], model) == [text]


def test_a_head_without_end_hides_no_text():
    pages = ["<html><head><meta charset=utf-8><title>T</title><script>x</script><p>It stands here. All of it.</p>",
             "<title>T</title><link rel=icon><p>It stands here. All of it.</p>",
             "<head><title>T</title></head><nav>Menu</nav><p>It stands here. All of it.</p><footer>Imprint</footer>"]
    assert page_text.main_texts(pages, page_text.default_model()) == ["It stands here. All of it."] * 3


def test_letters_of_all_planes_count(spark):
    model = language.fit_languages(["abc abd", "xyz xyw"], ["aa", "bb"])
    rows = spark.createDataFrame([("\U00020000\U00030000",), ("\U0001F600 1",)], "text string")
    assert [r["lang_pred"] == "und" for r in language.predict_languages(rows, model).collect()] == [False, True]


def test_mix_leaves_columns_of_any_name(spark):
    names = ["n", "rate", "passed", "of", "sized", "scale", "copies"]
    rows = spark.createDataFrame([(i, "a b c", "s", *range(7)) for i in range(9)], ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(rows)
    assert mixed.count() == 9 and {tuple(r) for r in mixed.select(names[:6]).collect()} == {(0, 1, 2, 3, 4, 5)}


def test_stages_keep_what_is_neither_a_copy_nor_rejected(spark):
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choice("abcdefghij") for _ in range(5)) for _ in range(40)) for _ in range(12)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3] + " end"),
            (4, None), (4, None), (5, None), (6, "")] + [(i, texts[i]) for i in range(7, 12)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [tuple(r)[:2] for r in kept.collect()]
    assert {t for _, t in got} - {texts[3], texts[3] + " end"} == {None, "", *texts[:3], *texts[7:]}
    assert len(got) == 3 + 1 + 3 + 5 and got.count((4, None)) == got.count((3, texts[2])) == 1
    for name, stage in corpus_pipeline.STAGES[2:4]:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_the_pipeline_runs_over_stored_tables(spark, workdir):
    rnd = random.Random(6)
    rows = []
    for i in range(120):
        letters = ("abcde", "vwxyz")[i % 2]
        words = ["".join(rnd.choice(letters) for _ in range(4)) for _ in range(40)]
        words[7] = "grumble" if i % 3 == 0 else words[7]
        rows.append((i, " ".join(words) + ".", "ab"[i % 2] * 2, "s", i % 3 == 0))
    rows += [(i + 200, *rows[i][1:]) for i in (1, 2)] + [(300, None, None, None, False), (301, "12", None, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic boolean")
    docs.drop("toxic").write.parquet(f"{workdir}/documents.parquet")
    docs.selectExpr("doc_id", "int(toxic) AS toxic").where("doc_id < 200").write.parquet(f"{workdir}/labels.parquet")
    got = corpus_pipeline.run(spark, workdir).collect()
    texts = {r[1] for r in rows if r[1] and len(r[1]) > 2 and not r[4]}
    assert {r["text"] for r in got} == texts and all(len(r["ids"]) > 40 for r in got)

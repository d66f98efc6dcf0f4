"""Texts with their middle last against plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from matchday.llm import infilling as fim


def _expected(doc_id, text, share=90, swapped=20):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < swapped:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rnd = random.Random(8)
    texts = [None, "", "a", "é", "word", "holds <P> itself", "<S", ">", "<<P", "S><M", "\n\r\n", "é\U0001F600x", "Z" * 900]
    texts += ["".join(rnd.choice("abXY \n<>PSMé中\U0001F600") for _ in range(rnd.randrange(1, 400))) for _ in range(150)]
    return [*texts, "many words " * 30_000]


def test_outputs_equal_plain_python_and_give_the_text_back(spark):
    texts = _texts()
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, "an id again")], "doc_id long, text string")
    rows = rows.selectExpr("*", "'clash' AS n", "1 AS output", "2 AS kept")
    for size in (16, fim.FRAME):
        made = fim.fill_in_middle(fim.frame_texts(rows, size))
        assert "text" not in made.columns and "kept" in made.columns
        got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", fim.output_text("output").alias("out"),
                          fim.output_digest("output").alias("digest"), fim.original_text("output", "form").alias("back")).collect()
        assert len(got) == len(texts) + 2
        for r in got:
            source = "no id" if r["doc_id"] is None else r["back"] if r["back"] == "an id again" else texts[r["doc_id"]]
            assert tuple(r)[1:6] == _expected(r["doc_id"], source)
            assert r["back"] == (source or "")
            assert r["digest"] == hashlib.sha256(r["out"].encode()).hexdigest()
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_only_cut_frames_are_compressed_anew(spark):
    rows = spark.createDataFrame([(1, "some words here. " * 5000)], "doc_id long, text string")
    row = fim.fill_in_middle(fim.frame_texts(rows, 1000), share=100).first()
    assert len(row["frames"]) > 50
    assert sum(f["data"] not in row["output"] for f in row["frames"]) <= 2


def test_no_documents_and_no_rearranged_ones(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(fim.frame_texts(empty)).count() == 0
    rows = spark.createDataFrame([(i, "some text") for i in range(20)], "doc_id long, text string")
    assert {r["form"] for r in fim.fill_in_middle(fim.frame_texts(rows), share=0).collect()} == {"plain"}
    assert {r["form"] for r in fim.fill_in_middle(fim.frame_texts(rows), share=100, swapped=100).collect()} == {"spm"}

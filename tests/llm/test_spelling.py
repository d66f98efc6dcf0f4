"""Spelling variants against a comparison of all pairs; all words are made up."""

from __future__ import annotations

import random
from collections import Counter

from matchday.llm.spelling import group_variants, letter_runs


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def _expected(occurrences):
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def _edited(rnd, word):
    at, letter = rnd.randrange(len(word)), rnd.choice("abéß")
    return rnd.choice((word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]))


def _rows(spark, words):
    return spark.createDataFrame([(w, 1) for w in words], "word string, n int")


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randrange(4, 12))) for _ in range(60)]
    words += ["a" * n for n in range(4, 30)] + ["ab" * 9]
    for _ in range(3):
        words += [_edited(rnd, rnd.choice(words)) for _ in range(60)]
    occurrences = [w for w in words for _ in range(rnd.choice((1, 3, 3, 6, 7, 14)))] + ["", None, None]
    expected = _expected(occurrences)
    got = group_variants(_rows(spark, occurrences))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    # The same result when most words are too long for the trie.
    assert {tuple(r) for r in group_variants(_rows(spark, occurrences), longest=7).collect()} == expected


def test_very_long_words_and_none_at_all(spark):
    long = "".join(random.Random(4).choice("abcde") for _ in range(3000))
    words = [long] * 6 + [long[:1500] + long[1501:]] * 3 + [long + "é"] * 3 + [long + "éé"] * 3 + ["short"] * 2
    assert {tuple(r) for r in group_variants(_rows(spark, words)).collect()} == _expected(words)
    assert group_variants(_rows(spark, [])).count() == 0


def test_words_of_a_text(spark):
    rows = spark.createDataFrame([("Über den FLUSS, Ñandú-x1y ×÷ İz",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(letter_runs("text")).collect()] == [
        ["Über", "den", "fluss", "Ñandú", "x", "y", "×÷", "z"], [], []]

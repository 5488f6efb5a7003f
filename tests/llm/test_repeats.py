"""Runs of repeated words against a search that tries every period."""

import random

import pytest

from callfold.llm.repeats import Run, collapse, find_repeats, runs_of


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((Run(s, n, p) for (s, n), p in found.items()), key=lambda r: (r.start, r.period))


@pytest.mark.parametrize("least", [3, 10, 24])
def test_runs_equal_an_exhaustive_search(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds = rng.choice([1, 2, 3, 40])
            words = [str(rng.randrange(kinds)).encode() for _ in range(rng.choice([0, 7, 60, 250]))]
            for _ in range(rng.randint(0, 3)):
                unit = [str(rng.randrange(kinds)).encode() for _ in range(rng.randint(1, 40))]
                at = rng.randint(0, len(words))
                words[at:at] = (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
            texts.append(words)
        assert runs_of(texts, least) == [every_run(words, least) for words in texts]


def test_a_long_text_of_one_word_is_one_run():
    assert runs_of([[b"na"] * 200_000]) == [[Run(0, 200_000, 1)]]


def test_collapsing_keeps_the_first_period():
    words = b"x " + b"a b c " * 10 + b"y"
    (runs,) = runs_of([words.split()])
    assert runs == [Run(1, 30, 3)]
    assert collapse(words.split(), runs) == b"x a b c y"


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, " \t\n", "old"), (4, "ja " * 30, "old"), (4, "ja " * 30, "old"), (None, "ñ é x", "old")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Runs string")
    found = find_repeats(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    out = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    assert out == [(0, [], "ñ é x"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 30, 1)], "ja"), (4, [(0, 30, 1)], "ja")]
    assert find_repeats(docs.limit(0)).count() == 0

"""The toxicity classifier on made-up texts."""

import random

import pytest

from callfold.llm import toxicity

WORDS = [a + b for a in ("ta", "me", "ru", "so", "li", "po") for b in ("na", "der", "mis", "tok", "val", "qui", "zen")]


def text(rng, toxic):
    """Made up for the test: invented words, in toxic texts with insults among them."""
    words = rng.choices(WORDS, k=rng.randint(20, 80))
    for _ in range(rng.randint(2, 5) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(["dolt", "blockhead", "grumbok" + rng.choice(WORDS)]))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)] + [(None, 0), ("x", None)]
    return toxicity.train(spark.createDataFrame(rows, "text string, label int"), toxicity.TrainingSettings(trees=5))


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "id int, text string, Score string, features int").coalesce(1)
    found = toxicity.score_toxicity(docs, model)
    assert found.columns == ["id", "text", "features", "score"]
    return [r.score for r in found.orderBy("id").collect()]


def test_held_out_texts_are_told_apart(spark, model):
    rng = random.Random(4)
    labels = [i % 2 for i in range(300)]
    found = scores(spark, model, [text(rng, toxic) for toxic in labels])
    right = sum((score >= 0.5) == toxic for score, toxic in zip(found, labels, strict=True))
    assert right / len(labels) > 0.97 and all(0 <= s <= 1 for s in found)


def test_disguised_and_inflected_words_count(spark, model):
    plain = " ".join(WORDS[:20])
    unseen, disguised, gaps, clean = scores(
        spark, model, [f"{plain} grumbokerei grumboksy", f"{plain} d0lt b1ockhead", f"{plain} d o l t and D.O.L.T", plain]
    )
    assert min(unseen, disguised, gaps) > 0.5 > clean


def test_odd_texts_get_a_low_score(spark, model):
    found = scores(spark, model, [None, "", " ", "!?", "a " * 100_000])
    assert len(set(found[:3])) == 1 and max(found) < 0.5


def test_one_sided_labels_give_their_share(spark):
    for rows, share in (([("a", 1), ("b", 1)], 1.0), ([("a", 0)], 0.0), ([], 0.0)):
        model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
        assert scores(spark, model, ["a"]) == [share]


def test_words_are_made_plain():
    seen = {w: toxicity.plain_word(w) for w in ("Idiot,", "l0ser", "s.c.u.m!", "loooser", "don't", "joe@example.com")}
    assert seen == {
        "Idiot,": ("idiot", False), "l0ser": ("loser", True), "s.c.u.m!": ("scum", True), "loooser": ("loser", False),
        "don't": ("don't", False), "joe@example.com": ("joe@example.com", False),
    }

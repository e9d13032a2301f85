"""Toxicity on made-up texts: rude words are rude by label only."""

import random

from punctus.llm.characters import count_grams, kneser_ney
from punctus.llm.toxicity import restore, score_toxicity, train_toxicity
from tests.llm.rows import ODD_TEXTS, documents


def labelled_texts():
    """Made-up sentences; those with "scoundrel" or "blockhead" are labelled toxic."""
    draw = random.Random(3)
    plain = "the river runs past old houses and people walk along its banks every single morning in spring".split()
    for i in range(400):
        words = [draw.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            words[draw.randrange(30)] = "scoundrel"
            words[draw.randrange(30)] = "blockhead"
        yield i, " ".join(words), int(i % 4 == 0 and bool({"scoundrel", "blockhead"} & set(words)))


def test_disguised_words_are_restored_and_scored(spark):
    labelled = spark.createDataFrame(list(labelled_texts()), "doc_id long, text string, toxic int")
    model = train_toxicity(labelled, labelled)
    rude = ["the river sc0undr3l and bl0ckhe@d", "people b l o c k h e a d and scoundrellll", "SCOUNDREL, blockhead!"]
    texts = ODD_TEXTS + ["the old houses", "1 2 3 4 !!! @@@"] + rude
    rows = {r.doc_id: r for r in score_toxicity(documents(spark, texts, score="clash"), model).collect()}
    assert [rows[i].predicted for i in range(len(texts))] == [0] * (len(texts) - 3) + [1] * 3
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[0].score == rows[1].score


def test_restore_follows_the_character_model(spark):
    costs = kneser_ney(count_grams(documents(spark, ["stupid questions are not stupid"] * 5)))
    assert [restore(w, costs) for w in ("stup1d", "stuuupid", "s t u p i d", "")] == ["stupid", "stupid", "stupid", ""]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert score_toxicity(documents(spark, ["text"]), train_toxicity(none, none)).count() == 1


def test_nothing_is_toxic_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = documents(spark, ["one text", "another", None])
    assert score_toxicity(docs, train_toxicity(docs.select("doc_id", "text"), none)).where("predicted = 1").count() == 0

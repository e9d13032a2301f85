"""Perplexity thresholds on made-up texts, and the character model's probabilities."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from punctus.llm.characters import SYMBOLS, count_grams, kneser_ney
from punctus.llm import filters, gram_tables, quality
from punctus.llm.quality import judge_quality
from punctus.llm.storage import written
from tests.llm.rows import ODD_TEXTS, documents


def sentences(n):
    draw = random.Random(2)
    words = "a quiet town lies between two hills where farmers grow barley and keep sheep".split()
    return [" ".join(draw.choice(words) for _ in range(60)) for _ in range(n)]


def test_probabilities_sum_to_one(spark):
    costs = kneser_ney(count_grams(documents(spark, sentences(20) + ODD_TEXTS)))
    assert np.allclose((0.5 ** costs.astype(float)).reshape(-1, SYMBOLS).sum(axis=1), 1, atol=1e-3)


def test_junk_goes_and_clean_text_stays(spark):
    clean = sentences(60)
    junk = ["barley " * 80, "xq%%% zw### vv&&& " * 20, "A QUIET TOWN LIES BETWEEN TWO HILLS!! " * 5]
    docs = documents(spark, [*clean, None, ""] + junk, accepted="clash")
    found = {r.doc_id: r.accepted for r in judge_quality(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert all(found[i] for i in range(len(clean) + 2))
    assert not any(found[i] for i in range(len(clean) + 2, len(found)))


def test_a_language_without_trusted_text_is_accepted(spark):
    english = documents(spark, sentences(40))
    russian = spark.createDataFrame([(100, "тихий город лежит между двумя холмами где растёт ячмень и пасутся овцы " * 5, "ru")],
                                    "doc_id long, text string, lang string")
    found = judge_quality(english.select("doc_id", "text", "lang").union(russian), english.select("doc_id"))
    assert found.where("doc_id = 100").first().accepted


def test_without_trusted_text_all_is_accepted(spark):
    docs = documents(spark, ["one", None])
    assert judge_quality(docs, docs.where("false").select("doc_id")).where("accepted").count() == 2
    assert judge_quality(documents(spark, []), docs.select("doc_id")).count() == 0


def test_texts_are_selected_exactly_though_ids_share_bits(spark, monkeypatch):
    monkeypatch.setattr(filters, "FILTER_BITS", 1 << 15)
    docs = spark.createDataFrame([(i + far, f"{i} {far}") for i in range(4) for far in (0, 1 << 15)] + [(None, "x")],
                                 "doc_id long, text string")
    wanted = spark.createDataFrame([(0,), (1,), (1 + (1 << 15),), (99,), (None,)], "doc_id long")
    assert sorted(r.text for r in filters.texts_of(docs, wanted).collect()) == ["0 0", "1 0", "1 32768"]


def test_trusted_grams_are_counted_in_one_process_for_each_task(spark):
    docs = documents(spark, sentences(8))
    counts = gram_tables.count_grams(docs, docs.where("doc_id < 3").select("doc_id"))
    assert sorted(counts.collect()) == sorted(gram_tables.count_grams(docs.where("doc_id < 3")).collect())
    assert counts._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1


def plain_costs(counts, asked):
    """Interpolated modified Kneser-Ney costs, gram by gram, as in the textbook."""
    orders = [Counter(counts)]
    for _ in range(gram_tables.ORDER - 1):
        orders.append(Counter(g[1:] for g in orders[-1]))
    levels = []
    for n in orders:
        c = [max(1, sum(v == i for v in n.values())) for i in (1, 2, 3, 4)]
        y = c[0] / (c[0] + 2 * c[1])
        cuts = [min(max(i - (i + 1) * y * c[i] / c[i - 1], 0.1), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.9))]
        total, spare = Counter(), defaultdict(float)
        for g, v in n.items():
            total[g[:-1]] += v
            spare[g[:-1]] += cuts[min(v, 3) - 1]
        levels.append((n, cuts, total, spare))

    def p(gram):
        if not gram:
            return 1 / (len(orders[-1]) + 1)
        n, cuts, total, spare = levels[gram_tables.ORDER - len(gram)]
        lower = p(gram[1:])
        if gram[:-1] not in total:
            return lower
        own = n[gram] - cuts[min(n[gram], 3) - 1] if gram in n else 0
        return (own + spare[gram[:-1]] * lower) / total[gram[:-1]]
    return {g: -math.log2(p(g)) for g in asked}


def test_costs_of_all_scripts_match_a_plain_model(spark):
    learnt = documents(spark, sentences(5) + ["тихий город лежит между холмами", "安静的小镇 安静的小镇", "a\0b 12 😀"])
    other = documents(spark, sentences(6) + ["ходил город медленно", "小镇安静", "new $$ \0"] + ODD_TEXTS)
    counts, asked = gram_tables.count_grams(learnt), gram_tables.count_grams(other)
    found = {r.gram: r.bits for r in gram_tables.kneser_ney(counts, asked).collect()}
    want = plain_costs({r.gram: r.n for r in counts.collect()}, [r.gram for r in asked.collect()])
    assert found.keys() == want.keys() and all(abs(found[g] - want[g]) < 1e-9 for g in want)


def test_costs_are_planned_from_written_tables_of_shorter_grams(spark):
    docs = documents(spark, sentences(3))
    counts = written(gram_tables.count_grams(docs))
    plan = gram_tables.kneser_ney(counts, counts)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 4  # the grams asked for, the counts twice, the costs of shorter grams


def test_letters_in_random_order_are_told_from_text_in_any_script(spark):
    draw = random.Random(3)
    words = "тихий город лежит между двумя холмами где растёт ячмень и пасутся овцы".split()
    clean = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(40)]
    docs = documents(spark, clean + ["".join(draw.sample(clean[0], len(clean[0])))])
    found = {r.doc_id: r.accepted for r in judge_quality(docs, docs.where("doc_id < 30").select("doc_id")).collect()}
    assert not found.pop(len(clean)) and all(found.values())


def test_joined_costs_equal_those_sent_to_tasks(spark, monkeypatch):
    docs = documents(spark, sentences(12) + ["quiet quiet barley", "xq%%% zw###"] + ODD_TEXTS)
    trusted = docs.where("doc_id < 10").select("doc_id")
    rows = []
    for size in (quality.FREQUENT, 40, 0):
        monkeypatch.setattr(quality, "FREQUENT", size)
        rows.append(sorted((r.doc_id, round(r.bits, 9)) for r in judge_quality(docs, trusted).collect()))
    assert len(rows[0]) == docs.count() and rows[0] == rows[1] == rows[2]

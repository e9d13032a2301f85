"""Groups of similar documents against comparing all pairs."""

import random
import re
from pathlib import Path

import pytest

from punctus.llm import components, jaccard
from punctus.llm.jaccard import near_duplicate_groups
from punctus.llm.storage import written
from tests.llm.rows import ODD_TEXTS, documents


def made_up_texts():
    """Invented words: copies, edited copies in chains around the threshold, and a line that many texts share."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeXY") for _ in range(4))
    texts = list(ODD_TEXTS)
    line = " ".join(word() for _ in range(12))
    for size in (3, 8, 30, 60, 120, 200):
        base = [word() for _ in range(size)]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(12):
            edited = list(base)
            for _ in range(draw.randrange(1, 4)):
                edited[draw.randrange(size)] = word()
            texts.append("\t".join(edited))
            base = edited if draw.random() < 0.5 else base
    texts += [line + "\n" + " ".join(word() for _ in range(draw.randrange(5, 40))) for _ in range(30)]
    return texts


def compare_all_pairs(texts, k, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, k, percent):
    texts = made_up_texts()
    found = near_duplicate_groups(documents(spark, texts, component_id="clash"), k, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == compare_all_pairs(texts, k, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_few_documents_take_little_disk(spark):
    """What tasks share lies on the disk of every machine, so it must be small for few texts, and go in the end."""
    def kept():
        return sum(f.stat().st_size for f in Path(spark.sparkContext._temp_dir).rglob("*") if f.is_file())

    before = kept()
    found = near_duplicate_groups(documents(spark, ["one two three four five six", "one two three four five seven"]), 4, 50)
    assert {r.component_id for r in found.collect()} == {0}
    assert kept() - before < 1 << 20


def test_compared_texts_take_less_room_than_their_shingles(spark, monkeypatch):
    draw = random.Random(7)
    words = [f"{draw.choice(['river', 'stone', 'cloud'])}{i % 40}" for i in draw.sample(range(20_000), 20_000)]
    sizes = []

    def measured(*tables):
        sizes.extend(sum(Path(f.removeprefix("file://")).stat().st_size for f in t.inputFiles()) for t in tables)

    monkeypatch.setattr(jaccard, "discard", measured)
    docs = documents(spark, [" ".join(words), " ".join([*words, "more"])]).withColumnRenamed("doc_id", "doc")
    pairs = spark.createDataFrame([(0, 1)], "a long, b long")
    assert [tuple(r) for r in jaccard._linked(pairs, docs, 4, 85).collect()] == [(0, 1)]
    assert max(sizes) < 2 * 8 * len(words) / 2


def test_components_are_planned_from_written_links(spark, monkeypatch):
    scans = []

    def recorded(table):
        scans.append(table._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet"))
        return written(table)
    monkeypatch.setattr(components, "written", recorded)
    edges = written(spark.createDataFrame([(1, 2), (2, 3), (3, 4), (8, 9)], "a long, b long"))
    found = sorted(map(tuple, components.connected_components(edges).collect()))
    assert found == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    assert max(scans) == 6  # both directions of the links, thrice

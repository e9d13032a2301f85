"""Filter figures against applying the filters in every order to each document."""

import re
from itertools import permutations

from punctus.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(250))
# Made-up texts, each failing another set of filters.
TEXTS = [LONG, LONG, LONG + " $", "Short TEXT", "Short TEXT", None, "", "a " * 300, "A " * 300, "A% " * 300, LONG.upper(),
         "\t one\x0btwo \n", "漢字 " * 260, LONG + " ÄÖÜ", "x" * 100_000]


def failures(rows, i):
    doc_id, text = rows[i][0], rows[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = any(r[0] is not None and doc_id is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    return {name for name, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search(r"[#$%&*|]", text) is not None, earlier)) if fails}


def test_equals_filters_applied_in_every_order(spark):
    rows = [(i * 3 % 31, t, (None, "de", "en")[i % 3]) for i, t in enumerate(TEXTS * 2)]
    rows += [rows[4], (None, LONG, "en")]  # a repeated row and a missing id
    labels = [(i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, 31, 2)] + [(0, 0, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, fails string")
    judged = filter_audit.with_labels(filter_audit.failed_filters(docs),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(judged).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed = [failures(rows, i) for i in range(len(rows))]
    want = {}
    for part in ("", "de", "en"):
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                total[f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in failed[i] for i in mine) - len(gone), sum(failed[i] == {f} for i in mine),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone))
        for key in [k for k in want if k[0] == part]:
            want[key] += (total[key[1][key[2] - 1]],)
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.with_labels(filter_audit.failed_filters(docs), labels)).count() == 0


def test_shares_of_one_and_two_filters():
    # A filter alone has all it removes; of two, each has half of what both remove and half of what it adds.
    assert filter_audit.shapley_weights(1) == [[0, 1]]
    assert filter_audit.shapley_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]

"""The manifest against a tree built node by node, and detection of changed texts."""

import hashlib
import zlib

import pytest

from punctus.llm.merkle import merkle_manifest
from tests.llm.rows import ODD_TEXTS


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, lowered=False):
    out = ""
    for name in ("doc_id", "source", "lang", "n_chars", "text"):
        value = row[name]
        if name == "text" and lowered and value is not None:
            value = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in value)
        out += "-" if value is None else f"{len(str(value).encode())}:{value}"
    return digest(out)


def climb(nodes):
    """The root of (digest, members) nodes; gives every member the siblings met on the way."""
    proofs = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        parents = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(([d for d, _ in run[:j]], [d for d, _ in run[j + 1:]]))
            parents.append((digest("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = parents
    return nodes[0][0], proofs


def expected(rows):
    order = lambda i: (rows[i]["doc_id"] is not None, rows[i]["doc_id"] or 0, leaf_of(rows[i]))
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    subroots, proofs, by_lang = [], {}, {}
    for lang in langs:
        members = sorted((i for i, r in enumerate(rows) if r["lang"] == lang), key=order)
        by_lang[lang], found = climb([(leaf_of(rows[i]), [i]) for i in members])
        subroots.append((by_lang[lang], members))
        proofs |= found
    root, upper = climb(subroots)
    out = []
    for i, r in enumerate(rows):
        path = proofs[i] + upper[i]
        changed = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0
        folded = leaf_of(r, lowered=changed)
        for left, right in path:
            folded = digest("".join(left) + folded + "".join(right))
        proof = digest("".join(d for left, right in path for d in left + right))
        out.append((r["doc_id"], leaf_of(r), by_lang[r["lang"]], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 70, "de": 8, "": 3, None: 65, "é": 1},
                                   {f"l{i}": 1 for i in range(10)}])
def test_equals_a_tree_built_node_by_node(spark, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            n += 1
            text = ODD_TEXTS[i] if i < len(ODD_TEXTS) and size > 8 else f"Text {i} with CAPITALS Ä"
            rows.append({"doc_id": n * 7 % 1000, "text": text, "lang": lang, "source": "made-up" if i % 3 else None,
                         "n_chars": i if i % 5 else None, "digest": "clash"})
    if n > 20:
        rows += [dict(rows[0]), dict(rows[1]), dict(rows[2], doc_id=None)]  # repeated rows and a missing id
    docs = spark.createDataFrame([tuple(r.values()) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, digest string")
    got = merkle_manifest(docs)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert merkle_manifest(docs).count() == 0

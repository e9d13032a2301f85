"""Word-table encoding against the tokenizers library, and the way back."""

import hashlib
import os
import pickle
import struct

import numpy as np
from tokenizers import Tokenizer

from punctus.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents

# Endings, blanks before line ends, special tokens, digits, joined marks, a long run without blanks.
TEXTS = ODD_TEXTS + ["I'll  we've'd it's 'so' ''s", " a\n\n b \t c  ", "x<|endoftext|> y <|endoftext", "3.14 №5 ½ ²",
                     "é   x​", "abc" * 5_000, "in " * 5_000]


def test_ids_and_text_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = {r.doc_id: r for r in bpe.encoding_report(documents(spark, TEXTS), path).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_extra_columns_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(documents(spark, ["one", None], ids="clash", other="kept"), path)
    assert encoded.columns == ["doc_id", "text", "lang", "source", "n_chars", "other", "ids"]
    assert [len(r.ids) for r in encoded.orderBy("doc_id").collect()] == [4, 0]
    assert bpe.encoding_report(documents(spark, []), path).count() == 0


def test_tasks_are_sent_no_empty_slots():
    hashed = np.array([5, 1 << 60, 3 << 60], np.uint64)
    table = bpe.WordTable.of(hashed, np.array([1, 2, 1]), np.array([7, 8, 9, 10], np.uint32))
    sent = pickle.dumps(table)
    assert len(sent) < 2_000
    back = pickle.loads(sent)
    for slot, ids in zip(hashed >> np.uint64(64 - bpe.SLOT_BITS), ([7], [8, 9], [10])):
        assert back.keys[slot] == table.keys[slot]
        assert back.ids[back.begins[slot]:][:back.counts[slot]].tolist() == ids

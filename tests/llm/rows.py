"""Small document tables for the tests."""

# Null, empty, blank only, one word, repeated rows, other scripts.
ODD_TEXTS = [None, "", " \t\n ", "word", "word", "the same row twice", "the same row twice", "héllo wörld ñ 漢字 😀 ok"]


def documents(spark, texts, lang="en", **extra):
    schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {k} string" for k in extra)
    rows = [(i, t, lang, "made-up", None if t is None else len(t), *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)

import hashlib

from pyspark.sql import functions as F

from cinerank.llm import fingerprints
from cinerank.llm.fingerprints import edited_paragraphs, fingerprint_edits, merkle_tree


def test_edits_in_order_of_ids(make_docs, rng, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_CHARS", 400)  # many ranges
    words = "été of the.\nand, 東京 x\n\ny".split(" ")
    texts = {i * 7: " ".join(rng.choices(words, k=rng.randrange(40))) for i in range(80)}
    texts |= {5000: None, 5001: "", 5002: "a b c d e f g h " * 4000, 5003: texts[0]}
    found = {r["doc_id"]: r for r in fingerprint_edits(make_docs(texts.items())).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, key in enumerate(ids):
        text, following = texts[key] or "", texts[ids[(i + 1) % len(ids)]] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        row = found[key]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert text != edited or row["near_edited"] == 1
    assert found[0]["fingerprint"] == found[5003]["fingerprint"]


def test_repeated_ids_single_and_empty_tables(make_docs):
    rows = fingerprint_edits(make_docs([(1, "aaaa bbbb"), (1, "aaaa bbbb"), (None, "cc dd")])).collect()
    assert len(rows) == 3
    one = fingerprint_edits(make_docs([(3, "abcd")])).first()
    assert one["edited_sha256"] == hashlib.sha256(b"abca").hexdigest()
    assert fingerprint_edits(make_docs([(1, "x")]).limit(0)).count() == 0


def test_texts_without_spaces_are_alike_in_part(make_docs, rng):
    for alphabet in ([chr(c) for c in range(0x4E00, 0x9000)], "abcdefghij"):
        texts = ["".join(rng.choices(alphabet, k=4000)) for _ in range(2)]
        for row in fingerprint_edits(make_docs(enumerate(texts))).collect():
            assert 0.7 < row["near_edited"] < 0.8 and row["near_next"] < 0.1


def test_branches_locate_an_edit(spark):
    df = spark.createDataFrame([("a\nb\n\nc\nd\ne", "a\nb\n\nc\nX\ne")], "x string, y string")
    places = df.select(edited_paragraphs(merkle_tree(F.col("x")), merkle_tree(F.col("y")))).first()[0]
    assert [tuple(p) for p in places] == [(1, 1)]

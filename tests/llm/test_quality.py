import numpy as np

from cinerank.llm.quality import count_grams, kneser_ney, score_quality, _parts


def test_probabilities_after_any_context_sum_to_one(spark):
    texts = spark.createDataFrame([("the cat sat the the mat",), ("on a mat the cat ate",), (None,)], "text string")
    part, = _parts(kneser_ney(count_grams(texts)))
    for prefix in (b"", b"c", b"th", b"cat", b"zq", b"mate"):
        total = 0.0
        for byte in range(256):
            # Every word is its prefix and one more byte; the rest of the word is scored alike.
            text = np.frombuffer(b" " + prefix + bytes([byte]) + b" ", dtype=np.uint8).astype(np.int64)
            whole, head = text[:-1], text[:-2]
            score = part.word_scores(whole, np.array([0]))[0]
            before = part.word_scores(head, np.array([0]))[0] if len(head) > 1 else 0.0
            total += np.exp(score - before)
        assert abs(total - 1) < 1e-6, prefix


def test_rejects_made_up_junk_and_keeps_held_out_text(spark, rng):
    parts = "an er th ing on re st and to of".split()
    word = lambda: "".join(rng.choices(parts, k=rng.randrange(1, 4)))
    good = [" ".join(word() for _ in range(rng.randrange(30, 90))) for _ in range(300)]
    junk = [" ".join(word().upper() + "!!" for _ in range(50)) for _ in range(20)]
    junk += [" ".join([word()] * 60) for _ in range(20)]
    rows = [(i, t, "en", 0) for i, t in enumerate(good + junk)] + [(900, None, None, 0), (901, " ", "xx", 0),
                                                                  (None, good[0], "en", 0), (0, good[0], "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, keep int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(None, 1, None), (0, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows)
    kept = {r["doc_id"] for r in found if r["keep"]}
    assert len(kept & set(range(200, 300))) >= 98 and not kept & set(range(300, 340))
    assert not kept & {900, 901} and None in kept
    none = score_quality(docs, labels.limit(0))
    assert none.filter("keep").count() == len(rows)


def test_every_trusted_document_counts_however_many_there_are(spark, rng):
    word = lambda: "".join(rng.choices("an er th ing on re st and to of".split(), k=rng.randrange(1, 4)))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(40)), "en") for i in range(60)],
                                 "doc_id long, text string, lang string")
    labels = lambda n: spark.range(n).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    few, many = ({r["doc_id"]: (r["perplexity"], r["threshold"]) for r in score_quality(docs, labels(n)).collect()}
                 for n in (60, 2_500_000))
    assert many.keys() == few.keys()
    assert all(abs(a - b) < 1e-9 * a for i in few for a, b in zip(few[i], many[i]))


def test_every_trusted_document_sets_the_threshold_of_its_language(spark, rng):
    word = lambda: "".join(rng.choices("an er th ing on re st and to of".split(), k=rng.randrange(1, 4)))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(40)), f"l{i}") for i in range(12)],
                                 "doc_id long, text string, lang string")
    labels = spark.range(12).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    assert len({r["threshold"] for r in score_quality(docs, labels).collect()}) == 12
    one = score_quality(docs, labels.limit(1)).collect()
    assert all(r["threshold"] is not None and r["keep"] for r in one)

import re

from cinerank.llm.licenses import scan_licenses

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def by_hand(text):
    """Every place of every phrase, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES.items()
              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_word_by_word_search(make_docs, rng):
    pool = "CC BY cc-by by General Public LICENSE license all Rights reserved é ÀB 4.0 x".split()
    texts = [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "cc", "by", "cc\x00by", "all rights", "All rights reserved. " * 3000]
    found = {r["doc_id"]: r for r in scan_licenses(make_docs(enumerate(texts))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == by_hand(text), text


def test_statements_may_differ_in_a_word(make_docs):
    texts = ["Licensed under the Apache License, Version 2.0.",
             "licensed below the Apache License version 2.0",
             "Licensed under the Apache Foundation, version 2.0",
             "Released under the MIT License.", "a mit of license"]
    rows = {r["doc_id"]: r for r in scan_licenses(make_docs(enumerate(texts))).collect()}
    assert [rows[i]["labels"] for i in range(5)] == ["apache-2.0", "apache-2.0", "", "mit", ""]
    assert rows[0]["score"] == 1.0 and 0.75 <= rows[1]["score"] < 1.0 and rows[4]["score"] == 0.0


def test_a_whole_key_phrase_is_enough_to_find_a_place(make_docs):
    text = "Redistributions and usage in source and binary forms, with or without modification, are permitted"
    assert scan_licenses(make_docs([(1, text)])).first()["labels"].startswith("bsd")


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([(1, "x")]).limit(0)).count() == 0

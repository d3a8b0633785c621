import hashlib
import re

from cinerank.llm.phrases import remove_repeated_passages


def by_hand(texts, length=50):
    """Removal by a table of the first document of every window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, out = {}, {}
    for i in sorted(words):
        gone = set()
        for p in range(len(words[i]) - length + 1):
            if first.setdefault(tuple(words[i][p:p + length]), i) != i:
                gone.update(range(p, p + length))
        kept = " ".join(w for p, w in enumerate(words[i]) if p not in gone)
        out[i] = (len(words[i]), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_matches_a_table_of_all_windows(make_docs, rng):
    passages = [" ".join(rng.choices("a b cé d\x85e f".split(" "), k=rng.randrange(40, 120))) for _ in range(12)]
    texts = {}
    for i in range(120):
        parts = [rng.choice([rng.choice(passages), rng.choice(passages)[rng.randrange(50):], "x\ty"])
                 for _ in range(rng.randrange(6))]
        words = "\n".join(parts).split(" ")
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "#"
        texts[i * 5 % 601] = " ".join(words)
    texts |= {700: None, 701: "ab " * 400, 702: "ab " * 49, 703: "ab " * 51, 704: texts[0]}
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
             for r in remove_repeated_passages(make_docs(texts.items())).collect()}
    expected = by_hand(texts)
    assert found == expected, [(i, found[i], expected[i]) for i in expected if found.get(i) != expected[i]][:5]


def test_repeated_ids_and_empty_table(make_docs):
    text = " ".join(map(str, range(90)))
    rows = remove_repeated_passages(make_docs([(1, text), (1, text), (2, text), (None, "z " * 60)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 90)]
    assert remove_repeated_passages(make_docs([(1, "x")]).limit(0)).count() == 0

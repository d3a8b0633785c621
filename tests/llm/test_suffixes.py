import hashlib

import numpy as np

from cinerank.llm.suffixes import multikey_quicksort, remove_repeated_strings


def by_hand(texts, length=100):
    """Removal by a table of every string's first start."""
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - length + 1):
            if first.setdefault(data[p:p + length], (i, p)) != (i, p):
                gone[p:p + length] = True
        spans = sum(1 for p in range(len(data)) if gone[p] and (p == 0 or not gone[p - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_a_table_of_all_strings(make_docs, rng):
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randrange(1, 9)))
    passages = ["".join(word() for _ in range(rng.randrange(15, 60))) for _ in range(12)]
    texts = {}
    for i in range(120):
        parts = [rng.choice([rng.choice(passages), rng.choice(passages)[rng.randrange(50):], word() * 3])
                 for _ in range(rng.randrange(6))]
        text = "".join(parts)
        if text and i % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts[i * 5 % 601] = text
    texts |= {700: None, 701: "ab" * 400, 702: "x" * 99, 703: "x" * 99, 704: "y" * 101, 705: texts[0]}
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
             for r in remove_repeated_strings(make_docs(texts.items())).collect()}
    expected = by_hand(texts)
    assert found == expected, [(i, found[i], expected[i]) for i in expected if found.get(i) != expected[i]][:5]


def test_sorts_strings_stably():
    data = np.frombuffer(b"ab" * 80 + b"abc" * 50 + b"ab" * 80, dtype=np.uint8)
    start = np.arange(len(data) - 100 + 1)
    order, equal = multikey_quicksort(data, start)
    strings = [data[s:s + 100].tobytes() for s in start]
    assert order.tolist() == sorted(range(len(start)), key=lambda i: strings[i])
    assert equal.tolist() == [i > 0 and strings[order[i]] == strings[order[i - 1]] for i in range(len(order))]


def test_repeated_ids_and_empty_table(make_docs):
    text, other = "".join(map(str, range(90))), "".join(map(str, range(500, 560)))
    rows = remove_repeated_strings(make_docs([(1, text), (1, text), (1, other), (None, "z" * 150)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 149), (1, 0), (1, 0), (1, 0)]
    assert remove_repeated_strings(make_docs([(1, "x")]).limit(0)).count() == 0

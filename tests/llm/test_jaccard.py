import re

from cinerank.llm.jaccard import SMALL, _unsettled, near_duplicate_groups


def by_hand(texts):
    """Components by comparing every pair of sets."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_components_match_all_pairs(make_docs, rng):
    texts = {}
    for size in [6, 9, 10, 12, 13, 14, 15, 16, 17, 18, 20, 25, 40, 120]:
        base = [f"w{rng.randrange(1000)}" for _ in range(size)]
        for _ in range(18):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                words[rng.choice([0, 1, 2, -1, -2, rng.randrange(size)])] = f"X{rng.randrange(1000)}"
            words += [f"y{rng.randrange(9)}" for _ in range(rng.randrange(4))]
            texts[len(texts) * 3] = " ".join(words)
    texts |= {9001: None, 9002: "", 9003: " ", 9004: "a b", 9005: "A\tb", 9006: "a b c", 9007: texts[0]}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicate_groups(make_docs(texts.items())).collect()}
    assert found == by_hand(texts)
    assert 8 <= SMALL < 20


def test_repeated_rows_and_empty_table(make_docs):
    rows = near_duplicate_groups(make_docs([(4, "a b c"), (4, "a b c"), (2, "a b c"), (None, "a b c")])).collect()
    assert sorted((r["component_id"] for r in rows)) == [2, 2, 2, 2]
    assert near_duplicate_groups(make_docs([(1, "x")]).limit(0)).count() == 0


def test_settled_pairs_are_not_looked_at_again(spark):
    lists = spark.createDataFrame([(1, 10, 11, 2), (1, 11, 11, 2), (2, 10, 11, 3), (2, 11, 11, 3), (2, 12, 11, 3)],
                                  "key long, node long, pivot long, length long")
    assert sorted((r["key"], r["node"]) for r in _unsettled(lists).collect()) == [(2, 10), (2, 12)]

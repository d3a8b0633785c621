import re
from itertools import permutations

from cinerank.llm import filter_audit
from cinerank.llm.filter_audit import audit_filters, combination_sizes, difference, intersection, union_sizes


def failures(doc_id, text, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": any(other < doc_id and t == text for other, t in texts.items())}.items() if fails}


def by_hand(docs, labels):
    """Every order applied filter by filter, document by document."""
    texts = {i: t or "" for i, t, _ in docs}
    failed = {i: failures(i, t, texts) for i, t in texts.items()}
    rows, shapley = {}, {}
    for part in {p or "" for _, _, p in docs}:
        ids = [i for i, _, p in docs if (p or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                fails = {i for i in ids if f in failed[i]}
                removed = left & fails
                left -= removed
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), len(fails - removed), sum(failed[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def make_docs(rng):
    docs = [(900, None, "en"), (901, "", None), (902, "", ""), (-5, "x", "en")]
    for i in range(300):
        n = rng.choice([3, 99, 100, 101, 130])
        words = [rng.choice(["é", "Ab", "c"]) + str(rng.randrange(rng.choice([50, 9999]))) for _ in range(n)]
        text = rng.choice([" ", "\n "]).join(words) + rng.choice(["", "", "|", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3])
        docs.append((i * 7, rng.choice([text, text, docs[-1][1]]), rng.choice(["en", "en", "de", None])))
    return docs


def test_report_matches_filtering_in_every_order(spark, rng, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 40)
    docs = make_docs(rng)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in docs[::2]} | {77777: (1, 1)}
    table = spark.createDataFrame([(i, t, p, "x", 0) for i, t, p in docs],
                                  "doc_id long, text string, lang string, part string, quality int")
    marks = spark.createDataFrame([(i, *m, "y") for i, m in labels.items()], "doc_id long, quality int, toxic int, list string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(table, marks).collect()}
    expected = by_hand(docs, labels)
    assert len(found) == 600 * 3 and found == expected


def test_merges_match_set_operations(rng):
    for _ in range(300):
        top = rng.choice([5, 40, 1000])
        lists = [sorted(rng.sample(range(top), rng.randrange(min(top, 60)))) for _ in range(3)]
        a, b, c = map(set, lists)
        assert intersection(*lists[:2]) == sorted(a & b) and difference(*lists[:2]) == sorted(a - b)
        sizes = union_sizes(lists)
        assert sizes[0b011] == len(a | b) and sizes[0b111] == len(a | b | c) and sizes[0b100] == len(c)
        assert combination_sizes(lists)[0b101] == len((a & c) - b)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en")], schema)
    rows = {(r["filter_order"], r["step"]): r for r in audit_filters(docs, labels).collect()}
    first = rows["EABCD", 1]
    assert (first["kept"], first["removed"], first["good_lost"]) == (1, 1, 0)
    assert (rows["EABCD", 2]["removed"], rows["EABCD", 2]["redundant"], rows["EABCD", 2]["good_lost"]) == (1, 1, 1)
    assert audit_filters(docs.limit(0), labels).count() == 0

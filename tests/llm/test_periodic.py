import hashlib
import re

from cinerank.llm.periodic import find_periodic_runs, summarize_runs


def by_hand(text):
    """Runs of a text by comparing words for every period, and the text without repeats."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs, gone = len(words), [], set()
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            part = words[i:i + length]
            if length >= max(6, 4 * p) and not any(part[d:] == part[:-d] for d in range(1, p)):
                runs.append((i, length, p))
                gone.update(range(i + p, i + length))
            i = max(j, i + 1)
    return n, sorted(runs), " ".join(w for k, w in enumerate(words) if k not in gone)


def make_texts(rng):
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "a b " * 4, "ab  ab\tab\nab ab ab é é", " x" * 7 + "  x"]
    for _ in range(400):
        parts = []
        for _ in range(rng.randrange(5)):
            unit = rng.choices("abcdé", k=rng.randrange(1, 12))
            parts += (unit * rng.randrange(1, 9))[rng.randrange(3):]
            parts += rng.choices(["x", "y", "zz"], k=rng.randrange(3))
        texts.append(rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t", "\r\n"]).join(parts) + rng.choice(["", "  "]))
    unit = [f"w{i}" for i in range(150)]
    return texts + [" ".join(unit * 5 + ["end"] + unit[:70] * 4), " ".join(unit * 30), "long " * 300_000]


def test_runs_match_a_comparison_of_all_periods(make_docs, rng):
    texts = make_texts(rng)
    rows = find_periodic_runs(make_docs(enumerate(texts))).collect()
    found = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows}
    assert found.pop(len(texts) - 1) == (300_000, [(0, 300_000, 1)], "long")
    for i, text in enumerate(texts[:-1]):
        assert found[i] == by_hand(text), text[:200]


def test_summary_names_the_run_with_most_periods(make_docs, rng):
    texts = make_texts(rng)[:300]
    for row in summarize_runs(find_periodic_runs(make_docs(enumerate(texts)))).collect():
        _, runs, collapsed = by_hand(texts[row["doc_id"]])
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        milli = top[1] * 1000 // top[2] if runs else None
        digest = hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert tuple(row)[1:] == (len(runs), *top, milli, digest, hashlib.sha256(collapsed.encode()).hexdigest())


def test_repeated_rows_and_empty_table(make_docs):
    rows = find_periodic_runs(make_docs([(1, "a " * 8), (1, "a " * 8), (None, "b")])).collect()
    assert sorted(r["collapsed"] for r in rows) == ["a", "a", "b"]
    assert find_periodic_runs(make_docs([(1, "x")]).limit(0)).count() == 0

from cinerank.llm.components import connected_components


def by_hand(links):
    """Least node that each linked node can reach."""
    least = {n: n for link in links for n in link}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_chains_stars_loops_and_repeats(spark, rng):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(460, 540) if i != 500]
    links = chain + star + star[:5] + [(b, a) for a, b in chain[:9]]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    proper = [link for link in links if link[0] != link[1]]
    found = connected_components(spark.createDataFrame([*links, (7, 7)], "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == by_hand(proper)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

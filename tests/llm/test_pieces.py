import os

import pyarrow as pa
import pytest

from cinerank.llm.pieces import SPACE, Encoder, PieceModel, encode_best


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def every_way(model, word):
    """All segmentations of a word with their scores, by trying every piece at every place."""
    pieces = {text: (float(model.score[i]), (i,)) for i, text in model.text.items()}
    ways = [[(0.0, ())]]
    for end in range(1, len(word) + 1):
        char = word[end - 1].encode()
        here = [(start, *pieces[word[start:end]]) for start in range(end) if word[start:end] in pieces]
        if word[end - 1] not in pieces:
            here.append((end - 1, -20.0 * len(char), tuple(model.byte_ids[b] for b in char)))
        ways.append([(s + score, ids + more) for start, score, more in here for s, ids in ways[start]])
    return sorted(ways[-1], key=lambda w: -w[0])


def test_best_segmentations_of_words(model):
    for word in ["the", "nation", "été", "x東y", "aaaaaa"]:
        found, expected = model.segment(SPACE + word, 6), every_way(model, SPACE + word)
        assert [round(s, 9) for s, _ in found] == [round(s, 9) for s, _ in expected[:6]]
        assert len({ids for _, ids in found}) == len(found)


def test_forward_pass_over_many_words(model):
    words = [SPACE + w for w in ["the", "a", "nation", "", "x東y", "😀", "aaaaaa", "quickly"]]
    for word, score, margin, ids in zip(words, *model.best_ids(words)):
        (first, _), (second, _) = (every_way(model, word) + [(float("-inf"), ())])[:2]
        assert score == pytest.approx(first) and margin == pytest.approx(first - second)
        assert model.decode(memoryview(ids).cast("i").tolist()) == word[1:]


def test_best_segmentations_of_a_text(model):
    scores = [round(a + b, 9) for a, _ in every_way(model, SPACE + "than") for b, _ in every_way(model, SPACE + "ion")]
    _, found = Encoder(model, 5).encode(["ion", "than ion"])
    assert [round(s, 9) for s, _ in found] == sorted(scores, reverse=True)[:5]


def test_round_trip(make_docs, tokenizer_dir):
    texts = ["", None, " ", "  a  b ", "x\n\ty", "naïve 東京 \U0001f600", f"a{SPACE}b {SPACE}", "z" * 5000, "a b " * 5000]
    rows = encode_best(make_docs(enumerate(texts)), os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert all(r["exact"] for r in rows) and {r["doc_id"] for r in rows} == set(range(len(texts)))


def test_pieces_of_many_words_stay_within_them(model):
    words = [SPACE, SPACE + "the\n", SPACE * 3, SPACE + "then", SPACE + "東"]
    lattice = model.lattice(words)
    pieces = {text: i for i, text in model.text.items()}
    for root, word in zip(lattice.root, words):
        inside = (lattice.source >= root) & (lattice.target <= root + len(word))
        found = {(int(s - root), int(e - root)) for s, e in zip(lattice.source[inside], lattice.target[inside])}
        assert found == {(s, e) for e in range(len(word) + 1) for s in range(e) if word[s:e] in pieces or e == s + 1}
    texts = ["", "naïve 東京 \U0001f600", "a\nb"]
    ids = [memoryview(b"".join(model.best_ids([SPACE + t.replace(" ", SPACE)])[2])).cast("i").tolist() for t in texts]
    assert list(model.decode_all(pa.array(ids, pa.list_(pa.int32())))) == texts

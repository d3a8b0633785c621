import os
import zlib
from collections import defaultdict

import numpy as np

from cinerank.llm.packing import best_fit, load_byte_bpe, pack_documents, plan_sequences


def test_plan_places_every_length_and_nears_the_bound():
    counts = np.zeros(2049, dtype=np.int64)
    np.add.at(counts, np.random.default_rng(1).integers(1, 2049, 20000), 1)
    for plan in (plan_sequences(counts), best_fit(counts)):
        placed = np.zeros(2049, dtype=np.int64)
        for pattern, many in plan.items():
            assert sum(pattern) <= 2048
            np.add.at(placed, list(pattern), many)
        assert (placed == counts).all()
    least = max(-(-int((counts * np.arange(2049)).sum()) // 2048), int(counts[1025:].sum()))
    assert sum(plan_sequences(counts).values()) <= 1.006 * least


def test_pieces_tile_documents_and_sequences(make_docs, rng, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    words = "the of naïve 東京 don't  x\n\n 12345 <b> é".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 50, 900, 5000]))) for _ in range(60)]
    texts += [None, "", texts[3], " ", texts[4] + "<|endoftext|>"]
    rows = pack_documents(make_docs(enumerate(texts)), path).collect()
    reference = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(range(len(texts)))
    for i, pieces in by_doc.items():
        ids = np.array(reference.encode(texts[i] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces.sort(key=lambda r: r["piece"])
        assert len(pieces) == -(-len(ids) // 2048) and sum(r["length"] for r in pieces) == len(ids)
        at = 0
        for n, r in enumerate(pieces):
            assert (r["piece"], r["start"]) == (n, at)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048


def test_added_tokens_in_a_text_keep_their_ids(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, reference = load_byte_bpe(path), Tokenizer.from_file(path)
    assert encoder.encode("<|endoftext|>", allowed_special="all") == [50256]
    for text in ("a <|endoftext|>\n\n b", "<|endoftext|><|endoftext|", "x<|endoftext|>  y"):  # made up
        assert encoder.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_empty_table(make_docs, tokenizer_dir):
    docs = make_docs([(1, "x")]).limit(0)
    assert pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_long_runs_of_spaces_get_the_ids_of_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer

    from cinerank.llm.packing import token_reader

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    text = "one" + " " * 1_000_000 + "two"
    assert token_reader(path)(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

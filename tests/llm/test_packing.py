"""Token pieces, packing and length histogram on small tables with odd rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm import lengths, packing, tokens

TEXTS = [(1, "Hello there, don't WORRY."), (2, None), (3, ""), (4, "ü 한국 <|endoftext|> x\x1cy 12"),
         (5, "word " * 5000), (6, " ".join(f"w{i}x" for i in range(900))), (1, "Hello there, don't WORRY."),
         (None, "no id\n\tat all"), (8, "a b c " * 600)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, length string")


def test_ids_are_those_of_the_tokenizer(docs):
    whole = Tokenizer.from_str(tokens.read_tokenizer())
    rows = tokens.token_pieces(docs, max_tokens=700).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.piece):
        got.setdefault(r.doc_id, b"")
        if r.doc_id != 1:
            assert len(got[r.doc_id]) == 4 * r.start
            got[r.doc_id] += r.ids
        got[r.doc_id] = got[r.doc_id] or r.ids
    for i, text in TEXTS:
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i], "<u4").tolist() == want


def test_every_piece_has_its_own_place(docs):
    rows = packing.pack_documents(docs).collect()
    assert sorted((r.doc_id or -1, r.piece) for r in rows).count((1, 0)) == 2
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in rows)
    assert len(by) <= -(-total // 2048) + 1


def test_plan_keeps_all_pieces_and_few_sequences():
    rng = np.random.default_rng(3)
    for top in (100, 60, 40):
        sizes = rng.integers(1, top + 1, 3000)
        histogram = {int(s): int(n) for s, n in zip(*np.unique(sizes, return_counts=True))}
        plan = packing.plan_packing(histogram, 100)
        back = {}
        for pattern, n in plan:
            assert sum(pattern) <= 100 and n > 0
            for s in pattern:
                back[s] = back.get(s, 0) + n
        assert back == histogram
        bound = max(-(-int(sizes.sum()) // 100), int((sizes > 50).sum()))
        assert sum(n for _, n in plan) <= bound * 1.01 + 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert packing.pack_documents(none).count() == 0
    assert lengths.length_histogram(none).count() == 0


def test_histogram_answers_every_limit(docs):
    histogram = lengths.length_histogram(docs)
    sizes = sorted(r.n_tokens for r in tokens.token_lengths(docs).collect())
    for r in histogram.collect():
        assert r.n_docs == sizes.count(r.n_tokens)
        assert r.docs_at_least == sum(s >= r.n_tokens for s in sizes)
        assert r.tokens_at_least == sum(s for s in sizes if s >= r.n_tokens)
        assert r.tokens_if_cut == sum(min(s, r.n_tokens) for s in sizes)
    cut = {r.context_limit: (r.docs_above, r.n_tokens) for r in lengths.tokens_within(histogram, [0, 3, 1000]).collect()}
    assert cut == {x: (sum(s > x for s in sizes), sum(min(s, x) for s in sizes)) for x in (0, 3, 1000)}
    half = lengths.length_quantiles(histogram, [0.5]).first().n_tokens
    assert half == sizes[(len(sizes) - 1) // 2]


def test_checksum_matches_zlib(docs):
    row = tokens.token_pieces(docs.where("doc_id = 4")).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(row.ids)

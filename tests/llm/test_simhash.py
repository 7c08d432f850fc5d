"""Fingerprints and links against brute force; the code's keys against their promise."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from telemetra.llm import golay, simhash


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_words_two_bits_apart_share_a_key():
    rng = np.random.default_rng(0)
    for bits in (21, 23):
        words = rng.integers(0, 1 << bits, 400)
        keys = golay.nearby(words, bits)
        assert {len(set(k[k >= 0])) for k in keys} <= set(range(1, 7))
        for i in range(bits):
            assert (golay.nearest(words ^ (1 << i))[:, None] == keys).any(axis=1).all()
            other = golay.nearby(words ^ (1 << i) ^ (1 << (i + 5) % bits), bits)
            shared = (keys[:, :, None] == other[:, None, :]) & (keys[:, :, None] >= 0)
            assert shared.any(axis=(1, 2)).all()


def test_all_links_are_found(spark):
    rng = np.random.default_rng(5)
    values = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 300)]
    for x in list(values):
        for n in (1, 2, 3, 4, 4, 4, 5):
            for bit in rng.choice(64, n, replace=False):
                x ^= -(1 << 63) if bit == 63 else 1 << int(bit)
            values.append(x)
    values = sorted(set(values))
    array = np.array(values, dtype=np.int64)
    want = {(int(array[i]), int(array[j])) for i in range(len(array))
            for j in np.flatnonzero(np.bitwise_count((array ^ array[i]).view(np.uint64)) <= 4) if i < j}
    got = [tuple(r) for r in simhash.fingerprint_links(
        spark.createDataFrame([(x,) for x in values], "fingerprint long")).collect()]
    assert set(got) == want
    assert len(got) <= 3 * len(want)


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One", "two Words", "tab\tand\x0bother ÄÖ É words HERE", "a\xa0b c"]
    for _ in range(60):
        words = [f"w{x}" for x in rng.integers(0, 5000, 300)]
        texts += [" ".join(words), " ".join(words).upper()]
        for k in range(3):
            texts.append(" ".join([*words[:-1], f"end{k}"]))
    rows = [(900 - i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (900, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def test_groups_match_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    value = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            low = min(group[j] for j in texts if (value[i] ^ value[j]).bit_count() <= 4)
            changed |= low < group[i]
            group[i] = min(group[i], low)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.fingerprint % 2**64 == value[r.doc_id], texts[r.doc_id]
        assert r.component_id == group[r.doc_id]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted({*group.values(), -1})


def test_empty_table(docs):
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.fingerprint_links(spark.range(10).select(F.col("id").alias("fingerprint"))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_no_table_of_documents_is_broadcast(spark, docs, capsys, monkeypatch):
    met = []
    monkeypatch.setattr(simhash, "connected_components", lambda links, a, b: met.append(links) or links.select(
        F.col(a).alias("node"), F.col(b).alias("component")))
    simhash.near_duplicates(docs).explain()
    met[0].explain()
    assert "Broadcast" not in capsys.readouterr().out

"""Token ids of whole documents, and their cut into pieces of bounded length.

The tokenizer drops white space and never joins characters across it, so a
text's ids are the ids of its white-space separated words in a row. Pretraining
text repeats its words all the time: each Python worker keeps the ids of words
it has met and only sends new words to the tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a worker remembers (about 200 bytes each); later ones are encoded each time.
REMEMBERED_WORDS = 400_000
_ENCODERS: dict[str, Callable[[bytes], bytes]] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, which workers get by value.

    `path` defaults to `word_bpe_49k.json` in the folder `TOKENIZER_DIR` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _rank_encoding(definition: str) -> tuple["tiktoken.Encoding", np.ndarray]:
    """The vocabulary as byte ranks, with a zero byte for the end of a word.

    Also returns the tokenizer's ids by rank.
    """
    import tiktoken

    model, byte = json.loads(definition)["model"], _byte_of_symbol()
    end = model["end_of_word_suffix"]

    def as_bytes(token: str) -> bytes:
        stem = token.removesuffix(end)
        return bytes(byte[c] for c in stem) + b"\0" * (stem != token)

    tokens = [*byte, *(c + end for c in byte)]
    tokens += ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ranks = {as_bytes(t): i for i, t in enumerate(tokens)}
    ids = np.array([model["vocab"][t] for t in tokens], dtype="<u4")
    return tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={}), ids


def word_encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids as little-endian unsigned 32-bit integers.

    New words in Latin letters go through the byte-rank form of the vocabulary,
    which gives the same ids several times faster; all others, and those that may
    hold a special token, go through the tokenizer itself.
    """
    if definition in _ENCODERS:
        return _ENCODERS[definition]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    ranked, id_of_rank = _rank_encoding(definition)
    parts = regex.compile(r"\p{L}+|\n|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+").findall
    other = regex.compile("[^\x01-\u012f\u0131-\u024f]|<\\|").search
    known: dict[bytes, bytes] = {}
    line_end = ranked.encode_ordinary("\n\0")[0]

    def learn(words: list[bytes]) -> dict[bytes, bytes]:
        found, text = {}, b"\n".join(words).decode("utf-8", "replace")
        if other(text):
            odd = [w for w in words if other(w.decode("utf-8", "replace"))]
            for word in odd:
                ids = tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
                found[word] = np.array(ids, dtype="<u4").tobytes()
            words = [w for w in words if w not in found]
            text = b"\n".join(words).decode("utf-8")
        if words:  # one call for all, each word's ids followed by those of a line end
            ranks = np.array(ranked.encode_ordinary("\0".join([*parts(text.lower()), "\n", ""])))
            ends = 4 * np.flatnonzero(ranks == line_end)
            ids = id_of_rank[ranks].tobytes()
            found.update(zip(words, [ids[x:y] for x, y in zip([0, *(ends + 4).tolist()], ends.tolist())]))
        if len(known) < REMEMBERED_WORDS:
            known.update(found)
        return found

    def encode(text: bytes) -> bytes:
        words = text.split()
        ids = list(map(known.get, words))
        if None in ids:
            new = learn(list({w for w, x in zip(words, ids) if x is None}))
            ids = [new[w] if x is None else x for w, x in zip(words, ids)]
        return b"".join(ids)

    _ENCODERS[definition] = encode
    return encode


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Each document's ids followed by `end_id`, cut every `max_tokens` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, and ids as little-endian unsigned 32-bit integers. A null or empty
    text is one piece with only `end_id`. Repeated rows give repeated pieces.
    """
    definition = read_tokenizer(tokenizer)
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * max_tokens
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        names = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, piece, ids = [], [], []
                for i, text in enumerate(_texts(part, 1)):
                    whole = encode(text) + end
                    for k, x in enumerate(range(0, len(whole), step)):
                        row.append(i)
                        piece.append(k)
                        ids.append(whole[x:x + step])
                count = np.array(piece, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(count * max_tokens), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names=names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and n_tokens, the number of ids of the whole text (null or empty: 0)."""
    definition = read_tokenizer(tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        for batch in batches:
            sizes = [len(encode(text)) // 4 for text in _texts(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        count, f"doc_id {id_type}, n_tokens long")

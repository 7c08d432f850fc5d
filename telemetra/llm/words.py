"""Words of whole texts as numbers, for work on arrays instead of strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A table that leaves digits, letters and characters beyond ASCII, with A-Z as a-z; all others become spaces.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class Words(NamedTuple):
    """The words of some texts in a row."""

    starts: np.ndarray  #: where each text begins, and the end of the last
    codes: np.ndarray  #: each word's place in `distinct`
    distinct: list[str]

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.starts[1:], np.diff(self.starts)) - np.arange(len(self.codes))


def split_words(texts: pa.StringArray, table: bytes | None = PLAIN) -> Words:
    """The words of a column of texts; null counts as empty.

    `table` replaces every byte first; without one, words are what stands between
    ASCII white space.
    """
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    lists = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset))
    found = lists.flatten().dictionary_encode()
    codes, distinct = found.indices.to_numpy(), found.dictionary.to_pylist()
    ends = lists.offsets.to_numpy().astype(np.int64)
    if "" in distinct:  # stands before a leading and after a trailing space
        real = codes != distinct.index("")
        ends = np.concatenate([[0], np.cumsum(real)])[ends - ends[0]]
        codes = codes[real]
    return Words(ends - ends[0], codes, distinct)

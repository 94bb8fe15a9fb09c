"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one would count differently, as tokens can reach
across their borders. Here the whole text is encoded once; tokens, which cover
it without gaps, get their spans from their lengths; and the spans are joined
with the spans of the sections. A token that crosses a border belongs to the
section that holds most of its bytes, and to the earlier one in a tie. The
counts of all sections thus add up to the count of the text.

Defined cases: a null or empty text has one empty section without tokens;
border offsets that are null, outside the text or repeated are ignored.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level ranks files split a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for the recursion of that pattern's matcher (which does not count \x1C-\x1F as white space).
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@functools.lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    """The encoder and the length in bytes of each token."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def encode_text(encoding, text: str) -> list[int]:
    """Token ids of ``text``. White space forms one word up to its last character, which belongs to what follows."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[done : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def tokens_by_section(lengths: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section; lengths: of all tokens; borders: where each section begins, from 0."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    owner, last = np.searchsorted(borders, begins, "right") - 1, np.searchsorted(borders, ends - 1, "right") - 1
    for t in np.flatnonzero(owner != last):
        edges = [begins[t], *borders[owner[t] + 1 : last[t] + 1], ends[t]]
        owner[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(borders))


def _sections(text: str, offsets: list[int] | None, encode, token_length: np.ndarray) -> list[tuple[int, int, int]]:
    """(begin, end, tokens) of each section, in characters."""
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = np.flatnonzero((raw & 0xC0) != 0x80)  # first byte of each character
    if offsets is None:
        borders = np.flatnonzero(raw == 10) + 1
        borders = np.concatenate([[0], borders[borders < len(raw)]])
    else:
        inside = sorted({o for o in offsets if o is not None and 0 < o < len(chars)})
        borders = np.concatenate([[0], chars[inside]]).astype(np.int64) if inside else np.zeros(1, np.int64)
    counts = tokens_by_section(token_length[encode(text)], borders) if len(raw) else np.zeros(1, np.int64)
    begins = np.searchsorted(chars, borders)
    return list(zip(begins.tolist(), [*begins[1:].tolist(), len(chars)], counts.tolist(), strict=True))


SECTIONS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))


def section_tokens(docs: DataFrame, ranks_file: str, offsets: Column | None = None) -> DataFrame:
    """doc_id, section (from 0), begin, end (in characters), n_tokens for each section of ``docs`` (doc_id, text).

    ``offsets``: array of the places where sections begin; by default each line is one.
    """

    @F.arrow_udf("array<struct<begin:long,end:long,n_tokens:long>>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding, lengths = _encoding(ranks_file)
        for texts, borders in batches:
            yield pa.array(
                [
                    [{"begin": a, "end": b, "n_tokens": n} for a, b, n in _sections(t.as_py() or "", o.as_py(), functools.partial(encode_text, encoding), lengths)]
                    for t, o in zip(texts, borders, strict=True)
                ],
                SECTIONS,
            )

    given = offsets.cast("array<long>") if offsets is not None else F.lit(None).cast("array<long>")
    found = docs.select("doc_id", F.posexplode(count(F.col("text"), given)).alias("section", "s"))
    return found.select("doc_id", "section", "s.begin", "s.end", "s.n_tokens")

"""Byte-level BPE encoding and decoding in linear time.

Token bytes are mapped to Latin-1 characters, so an Aho-Corasick automaton over
characters finds the longest token at every position.  Encoding takes the
longest match and backtracks to a shorter one whenever two neighbouring tokens
could not both come out of the merges.  Whether a pair is compatible is decided
by undoing its merges and remembered, which gives exactly the tokens of the
merge procedure without running it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are split by this pattern and each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries after which a worker's memory of encoded pieces or token pairs starts afresh.
REMEMBERED = 400_000


class _Pieces(dict):
    """Token ids of the pieces met so far, encoded when they are first asked for."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encoder.encode_piece(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes byte strings by a table of token ranks, where a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.ranks = ranks
        self.longest = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        #: The next shorter token that begins each token, and the pair it was merged from.
        self.shorter = {rank: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), None)
                        for rank, t in self.tokens.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._pieces = _Pieces(self)
        for rank, token in self.tokens.items():
            if len(token) > 1:
                self.parts[rank] = self._last_merge(token, rank)
                self.merged[self.parts[rank]] = rank

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens that are joined last when the bytes of a token are merged in order of rank."""
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            _, i = min((self.ranks.get(pieces[i] + pieces[i + 1], rank), i) for i in range(len(pieces) - 1))
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return self.ranks[pieces[0]], self.ranks[pieces[1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges can leave these two tokens side by side.

        The merges of both tokens are undone from the latest to the earliest; at
        no time may the two tokens at the border have a merge of their own that
        comes before the one just undone.
        """
        known = self._fits.get((left, right))
        if known is not None:
            return known
        a, b, limit, fits = left, right, len(self.tokens) + 1, True
        while True:
            if self.merged.get((a, b), limit) < limit:
                fits = False
                break
            # Undo the later merge; at equal ranks the left one was merged first.
            if a > b and a in self.parts:
                limit, a = a, self.parts[a][1]
            elif b in self.parts:
                limit, b = b + 1, self.parts[b][0]
            elif a in self.parts:
                limit, a = a, self.parts[a][1]
            else:
                break
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        self._fits[left, right] = fits
        return fits

    def _backtrack(self, piece: bytes) -> tuple[int, ...]:
        longest: list[int | None] = [None] * len(piece)
        for end, rank in self.longest.iter(piece.decode("latin-1")):
            longest[end - len(self.tokens[rank]) + 1] = rank  # later matches from one start are longer
        n = len(piece)
        out: list[int] = []
        open_at, at, token = [True] * (n + 1), 0, longest[0]
        while at < n:
            end = at + len(self.tokens[token])
            if open_at[end] and (not out or self.compatible(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < n else None
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                open_at[at] = False
                token = out.pop()
                at -= len(self.tokens[token])
        return tuple(out)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The token ids of one match of the split pattern."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else self._backtrack(data)

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text; special tokens have no meaning in it."""
        return list(chain.from_iterable(map(self._pieces.__getitem__, _SPLIT.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_SPLIT = regex.compile(PATTERN)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(read_ranks(content))


def encode(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (token ids of the whole text) and ``decoded`` (their bytes).

    Null and empty texts give no tokens.  The rank file is read by the driver,
    by default from the folder in ``TOKENIZER_DIR``, and sent to the workers
    (a vocabulary is about a megabyte); each worker builds its encoder once.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            # Token lists are several times the size of their text, so they leave in small batches.
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.binary())],
                    ["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)

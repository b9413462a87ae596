"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are first cut into pieces (words with their leading space, numbers,
punctuation, white space, English contractions), then each piece is merged by
the rank table. The cut needs no regular expression: every code point gets a
class, a small automaton reads the classes, and because transition functions
compose associatively, blocks of text are scanned side by side in numpy.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_documents

#: Symbols the automaton reads: one per code point, and END between texts.
LETTER, NUMBER, OTHER, SHORT, LONG, GREEDY, BLANK, BREAK, END = range(9)
#: States: inside a run of letters, numbers, other signs or white space; after
#: a space that joins what follows; inside a contraction with one or two
#: letters to come; after a closed piece.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINING, ONE_MORE, TWO_MORE, CLOSED = range(8)
BLOCK = 256
CHARS_AT_ONCE = 1 << 20
TOKENS_AT_ONCE = 1 << 18
CACHED_BYTES = 1 << 25
#: What a cached piece takes up beside its own bytes and ids.
CACHE_ENTRY = 200
#: Longer pieces are merged with a heap, whose cost does not grow with the square of their length.
SHORT_PIECE = 128
NO_RANK = 1 << 30


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, does a piece start here) for each symbol and state."""
    after = np.empty((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (SHORT, ONE_MORE),
                          (LONG, TWO_MORE), (GREEDY, IN_SPACE), (BLANK, JOINING), (BREAK, CLOSED), (END, CLOSED)):
        after[symbol] = state
        starts[symbol, state] = state not in (IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE)
    starts[[LETTER, NUMBER, OTHER], JOINING] = False
    after[LETTER, ONE_MORE], after[LETTER, TWO_MORE] = CLOSED, ONE_MORE
    starts[LETTER, [ONE_MORE, TWO_MORE]] = False
    for apostrophe in (SHORT, LONG):  # after a space or another sign it is an ordinary sign
        after[apostrophe, [IN_OTHERS, JOINING]] = IN_OTHERS
        starts[apostrophe, [IN_OTHERS, JOINING]] = False
    return after, starts


AFTER, STARTS = _automaton()


def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, GREEDY (white space) or OTHER for every code point.

    Asked of the installed tokenizer library, whose Unicode tables may be
    newer than Python's.
    """
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, value in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", GREEDY)):
        probe = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = probe.decode_bytes(probe.encode_ordinary(every))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = value
    return classes


def symbols(codes: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each code point; ``ends`` are the positions between texts."""
    out = classes[codes]
    out[ends] = END
    following = np.append(out[1:], END)
    last_space = (out == GREEDY) & (following != GREEDY) & (following != END)
    quotes = np.flatnonzero((codes == ord("'")) & (following == LETTER))
    out[last_space] = np.where(codes[last_space] == ord(" "), BLANK, BREAK)
    padded = np.append(codes, [0, 0]).astype(np.uint32)
    first, second = padded[quotes + 1], padded[quotes + 2]
    pair = np.isin(first * 0x110000 + second, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
    second_is_text = np.append(out, [END, END])[quotes + 2] != END
    out[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    out[quotes[pair & second_is_text]] = LONG
    return out


def piece_starts(read: np.ndarray) -> np.ndarray:
    """Where pieces start, by a two-level scan over composed transition functions."""
    n = len(read)
    rows = -(-n // BLOCK)
    grid = np.full(rows * BLOCK, END, np.uint8)
    grid[:n] = read
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T).astype(np.intp) * 8
    after, starts = AFTER.ravel(), STARTS.ravel()
    through = np.repeat(np.arange(8, dtype=np.uint8)[:, None], rows, axis=1)
    for symbol in grid:  # each block's function from entry state to exit state
        through = after[symbol + through]
    step = 1
    while step < rows:  # prefix composition over blocks
        through[:, step:] = np.take_along_axis(through[:, step:], through[:, :-step].astype(np.intp), axis=0)
        step *= 2
    state = np.append(np.uint8(CLOSED), through[CLOSED, :-1])
    out = np.empty((BLOCK, rows), bool)
    for k, symbol in enumerate(grid):
        at = symbol + state
        out[k], state = starts[at], after[at]
    return np.flatnonzero(out.T.ravel()[:n])


class PieceMerger:
    """Merges many pieces at once, always joining the pair of lowest rank, leftmost first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece."""
        out: dict[int, bytes] = {}
        short = []
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = pack("<I", whole)
            elif len(piece) <= SHORT_PIECE:
                short.append(i)
            else:
                found = self.merge_long(piece)
                out[i] = pack(f"<{len(found)}I", *found)
        if short:
            out.update(zip(short, self.merge_short([pieces[i] for i in short])))
        return [out[i] for i in range(len(pieces))]

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        rank = np.append(self.pair_ranks(ids[:-1], ids[1:]), NO_RANK)
        rank[np.cumsum(sizes) - 1] = NO_RANK  # a piece's last part has no right neighbour
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            going = best >> 32 < NO_RANK
            if not going.all():
                stays = np.repeat(going, np.diff(np.append(first, len(ids))))
                done_ids.append(ids[~stays])
                done_owner.append(owner[~stays])
                moved = np.cumsum(stays) - 1
                best, ids, owner, rank = best[going], ids[stays], owner[stays], rank[stays]
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(ids):
                break
            ids[at] = best >> 32
            rank[at] = NO_RANK
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))
            ids, owner, rank = ids[stays], owner[stays], rank[stays]
            right = at[np.append(owner[1:], -1)[at] == owner[at]]
            rank[right] = self.pair_ranks(ids[right], ids[right + 1])
            left = at[(at > 0) & (owner[at - 1] == owner[at])]
            rank[left - 1] = self.pair_ranks(ids[left - 1], ids[left])
        owner = np.concatenate(done_owner)
        packed = np.concatenate(done_ids)[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same joins by a heap, whose cost does not grow with the square of the length."""
        n, ranks = len(piece), self.ranks
        end = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is joined
        before = list(range(-1, n))
        waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, left, stop = heapq.heappop(waiting)
            middle = end[left]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[left], end[middle] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := ranks.get(piece[left:end[stop]])) is not None:
                    heapq.heappush(waiting, (rank, left, end[stop]))
            if left and (rank := ranks.get(piece[before[left]:stop])) is not None:
                heapq.heappush(waiting, (rank, before[left], stop))
        return [ranks[piece[i:e]] for i, e in enumerate(end) if e]


class ByteBpe:
    """A rank table with its cache of merged pieces."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.classes, self.merger = classes, PieceMerger(ranks)
        self.pieces: dict[bytes, bytes] = {}
        self.cached = 0
        tokens = sorted(ranks, key=ranks.__getitem__)
        places = np.array([ranks[t] for t in tokens])
        self.sizes, self.begins = np.zeros((2, places[-1] + 1), np.int64)
        self.sizes[places] = [len(t) for t in tokens]
        self.begins[places] = np.cumsum(self.sizes[places]) - self.sizes[places]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> Iterator[list[bytes]]:
        """The packed ids of each text, in lists that cover about CHARS_AT_ONCE characters."""
        begin = 0
        while begin < len(texts):
            stop, chars = begin, 0
            while stop < len(texts) and (stop == begin or chars + len(texts[stop]) <= CHARS_AT_ONCE):
                chars += len(texts[stop]) + 1
                stop += 1
            yield self._encode_together(texts[begin:stop])
            begin = stop

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = piece_starts(symbols(codes, ends, self.classes))
        data = joined.encode()
        marks = np.searchsorted(starts, ends).tolist()  # the pieces that are marks between texts
        if len(data) != len(codes):
            width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
            starts = (np.cumsum(width) - width)[starts]
        cuts = starts.tolist()
        pieces = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        if self.cached > CACHED_BYTES:
            self.pieces.clear()
            self.cached = 0
        new = list(set(pieces) - self.pieces.keys())
        merged = self.merger.merge(new)
        self.pieces.update(zip(new, merged))
        self.cached += sum(map(len, new)) + sum(map(len, merged)) + CACHE_ENTRY * len(new)
        ids = list(map(self.pieces.__getitem__, pieces))
        return [b"".join(ids[a:b]) for a, b in zip([0, *(m + 1 for m in marks)], marks)]

    def offsets(self, ids: bytes) -> bytes:
        """Byte offset in the text at which each token begins."""
        size = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(size) - size).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """Put each token's bytes at its offset."""
        tokens, at, parts = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64), []
        for i in range(0, len(tokens), TOKENS_AT_ONCE):
            some, place = tokens[i:i + TOKENS_AT_ONCE], at[i:i + TOKENS_AT_ONCE]
            size = self.sizes[some]
            source = np.repeat(self.begins[some] - place, size)
            source += np.arange(place[0], place[0] + len(source))
            parts.append(self.bytes[source].tobytes())
        return b"".join(parts)


def _worker_bpe(shared: Broadcast) -> ByteBpe:
    """This Python worker's tokenizer; it stays beside the broadcast table, with its cache, from task to task."""
    if "bpe" not in shared.value:
        shared.value["bpe"] = ByteBpe(shared.value["ranks"], shared.value["classes"])
    return shared.value["bpe"]


class Tokenizer:
    """A rank file, readable by the driver, made usable in tasks.

    The rank table (a file of fixed size) and the code-point classes (1.1 MB)
    are broadcast once.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._shared = spark.sparkContext.broadcast({"ranks": ranks, "classes": code_point_classes()})

    def encode(self, docs: DataFrame, text: str = "text", decode: bool = False) -> DataFrame:
        """Add ``ids`` (token ids) and ``offsets`` (the byte at which each token
        begins), both packed as little-endian unsigned 32-bit integers.

        Texts are encoded whole; a null or empty text has no tokens. Existing
        columns of these names are replaced. With ``decode`` the ids are also
        decoded again at once, into ``decoded``: one tokenizer per task does
        both, where :meth:`decode` afterwards would hold a second one.
        """
        shared = self._shared
        names = ["ids", "offsets", "decoded"] if decode else ["ids", "offsets"]

        @F.pandas_udf(", ".join(f"{c} binary" for c in names))
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            bpe = _worker_bpe(shared)
            for texts in batches:
                for ids in bpe.encode(texts.tolist()):
                    out = {"ids": ids, "offsets": [bpe.offsets(i) for i in ids]}
                    if decode:
                        out["decoded"] = [bpe.decode(i, o) for i, o in zip(ids, out["offsets"])]
                    yield pd.DataFrame(out)

        return (docs.withColumn("_tokens", encoded(F.coalesce(F.col(text), F.lit(""))))
                .withColumns({c: F.col(f"_tokens.{c}") for c in names}).drop("_tokens"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for (null where they are null)."""
        shared = self._shared

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            bpe = _worker_bpe(shared)
            for ids, offsets in batches:
                yield pd.Series([None if i is None else bpe.decode(i, o) for i, o in zip(ids, offsets)], dtype=object)

        return encoded.withColumn("decoded", decoded("ids", "offsets"))


def default_tokenizer(spark: SparkSession) -> Tokenizer:
    """The multilingual rank table in the folder that ``TOKENIZER_DIR`` names."""
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text they decode to."""
    docs = default_tokenizer(spark).encode(read_documents(spark, data_dir, "doc_id", "text"), decode=True)
    return docs.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

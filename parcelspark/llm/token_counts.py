"""Token counts of texts under a byte-level BPE vocabulary, without encoding them.

A text is cut into pieces as the vocabulary's split pattern does; numpy finds all borders of
a batch from the classes of its characters.  The bytes of a piece are a linked list of
symbols, and a heap gives the adjacent pair of lowest rank: popping it merges the pair, until
no pair has a rank.  A piece has as many tokens as bytes less merges.  Each worker remembers
the counts of short pieces, so that common words are merged once.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelspark.llm.words import pieces

LETTER, NUMBER, OTHER, SPACE = range(4)
#: What may follow an apostrophe as a piece of its own.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES, REMEMBERED_BYTES = 1_000_000, 40
SYMBOL_BITS = 20


@dataclass
class Vocabulary:
    """Merge ranks by pair of symbols, the symbol each rank makes, character classes, and whole-text tokens."""

    ranks: dict[int, int]
    made: list[int]
    classes: np.ndarray
    added: list[str]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every code point.

    Libraries know different versions of Unicode.  Where two of them disagree on a character,
    the tokenizer is asked: it leaves a character whole between two others of its class.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern, major in ((LETTER, r"\p{L}", "L"), (NUMBER, r"\p{N}", "N")):
        newer = set(regex.findall(pattern, characters))
        older = {c for c in characters if unicodedata.category(c)[0] == major}
        around = "a" if kind == LETTER else "1"
        asked = {c for c in newer ^ older if len(tokenizer.pre_tokenizer.pre_tokenize_str(around + c + around)) == 1}
        classes[[ord(c) for c in newer & older | asked]] = kind
    classes[[ord(c) for c in regex.findall(r"\s", characters)]] = SPACE
    return classes


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    pair_of = lambda merge: merge if isinstance(merge, list) else merge.split(" ")
    symbols, ranks, made = byte_letters(), {}, []
    for rank, (left, right) in enumerate(map(pair_of, parts["model"]["merges"])):
        ranks.setdefault(symbols[left] << SYMBOL_BITS | symbols[right], rank)
        made.append(symbols.setdefault(left + right, 256 + rank))
    added = [token["content"] for token in parts["added_tokens"]]
    return Vocabulary(ranks, made, character_classes(Tokenizer.from_file(path)), added)


def token_count(piece: bytes, ranks: dict[int, int], made: list[int]) -> int:
    """Number of symbols left when no adjacent pair of `piece` can be merged."""
    symbols = list(piece)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for at in range(n - 1):
        rank = ranks.get(symbols[at] << SYMBOL_BITS | symbols[at + 1])
        if rank is not None:
            heap.append((rank, at))
    heapq.heapify(heap)
    left = n
    while heap:
        rank, at = heapq.heappop(heap)
        right = after[at]
        if symbols[at] < 0 or right == n or ranks.get(symbols[at] << SYMBOL_BITS | symbols[right]) != rank:
            continue  # one of the two has been merged since
        symbols[at], symbols[right] = made[rank], -1
        left -= 1
        follower = after[at] = after[right]
        if follower < n:
            before[follower] = at
            rank = ranks.get(symbols[at] << SYMBOL_BITS | symbols[follower])
            if rank is not None:
                heapq.heappush(heap, (rank, at))
        leader = before[at]
        if leader >= 0:
            rank = ranks.get(symbols[leader] << SYMBOL_BITS | symbols[at])
            if rank is not None:
                heapq.heappush(heap, (rank, leader))
    return left


class Counts(dict):
    """Token counts by piece, filled as they are asked for.

    As a broadcast value it stays in a worker for all of its tasks.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: bytes) -> int:
        count = token_count(piece, self.vocabulary.ranks, self.vocabulary.made)
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count


def piece_starts(kinds: np.ndarray, points: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where pieces begin among the characters of some texts, given the class and code point of each.

    Runs of one class are pieces.  Blanks before other text give up their last character, which
    joins what follows if it is a plain space.  An apostrophe with a contraction after it takes
    that contraction, unless a space or a sign precedes it in its piece.
    """
    n = len(kinds)
    first = np.zeros(n + 1, bool)
    first[borders] = True
    starts = first.copy()
    starts[1:n] |= kinds[1:] != kinds[:-1]
    blank = np.append(kinds == SPACE, True)
    last_blank = np.flatnonzero(blank[:n] & ~blank[1:] & ~first[1:])
    starts[last_blank] = True
    starts[last_blank[points[last_blank] == 0x20] + 1] = False

    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    marks = np.flatnonzero((points == 0x27) & starts[:n] & ~first[1:])
    taken = np.zeros(len(marks), np.int64)
    for ending in CONTRACTIONS:
        fits = taken == 0
        for step, letter in enumerate(ending, 1):
            fits &= (padded[marks + step] == ord(letter)) & ~first[np.minimum(marks + step, n)]
        taken[fits] = len(ending)
    marks, taken = marks[taken > 0], taken[taken > 0]
    starts[marks + 1] = False
    rest = marks + taken + 1
    starts[rest[rest < n]] = True
    return np.flatnonzero(starts[:n])


def counted(data: np.ndarray, borders: np.ndarray, counts: Counts) -> np.ndarray:
    """Token count of each text; text i is data[borders[i]:borders[i + 1]]."""
    whole = data.tobytes()
    marks = [m.span() for token in counts.vocabulary.added for m in regex.finditer(regex.escape(token.encode()), whole)]
    marks = [(a, b) for a, b in marks if np.searchsorted(borders, a, "right") == np.searchsorted(borders, b, "left")]
    inner = np.unique(np.concatenate([borders, np.array(marks, np.int64).ravel()]))
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
    starts = leads[piece_starts(counts.vocabulary.classes[points], points, np.searchsorted(leads, inner))]
    in_mark = np.zeros(len(starts), bool)
    for a, b in marks:
        in_mark[np.searchsorted(starts, a) : np.searchsorted(starts, b)] = True
    ends = np.append(starts[1:], len(data))
    kept = ~in_mark
    found = np.zeros(len(starts) + 1, np.int64)
    found[:-1][kept] = [counts[whole[a:b]] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]
    found[np.searchsorted(starts, [a for a, _ in marks])] = 1
    sums = np.concatenate([[0], np.cumsum(found)])
    return np.diff(sums[np.searchsorted(starts, borders)])


def token_counts(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Number of tokens of every whole text, as the tokenizers library would encode it.

    The vocabulary is read on the driver, by default from the folder that TOKENIZER_DIR names.
    Its added tokens count as one token where a text holds them; none are put around texts.
    Returns one row per input row, repeated rows included: doc_id, n_bytes (UTF-8), n_tokens
    and over_limit (more than `limit` tokens).  A null text counts as empty and has no tokens.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(Counts(read_vocabulary(path)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            n_tokens = np.zeros(len(batch), np.int64)
            for at, to, data, borders in pieces(batch.column("text")):
                n_tokens[at:to] = counted(data, borders, counts) if len(data) else 0
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", n_bytes)
    counted_rows = texts.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")
    return counted_rows.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-pair encoding of whole texts, and decoding.

New words are encoded by speculation. A greedy longest match proposes tokens;
a vectorised test then asks of every adjacent pair whether merging could ever
cross the boundary between the two. A word whose pairs all pass is encoded
right; only the others are merged step by step. All new words of a batch take
each of these steps together. Every Python worker remembers the pieces of text
it has met, so a frequent word is encoded about once per worker.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from panelkit.llm.text import slices

NEVER = np.iinfo(np.int64).max
#: Pieces between spaces that a worker remembers before it starts afresh, and how many
#: characters they may have: together they bound its memory.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40
#: Words of up to this many bytes are encoded together, longer ones each with a heap.
SHORT = 40
#: Stands for the end of a word among its bytes.
END = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of a BPE tokenizer file with word-end tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: One more than there are tokens; the last number stands for "no token".
        self.size = max([*ids.values(), *self.special.values()]) + 2
        self.names = [""] * self.size
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        self.pattern = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)))
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        # rank: when a token is made, -1 for the letters; left and right: what it is made of
        self.rank = np.full(self.size, -1)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        a, b, made = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]).T
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), a, b
        self.pairs, self.made = pd.Index(a * self.size + b), made
        byte = {c: i for i, c in enumerate(letters)}
        spelled = {i: [*map(byte.__getitem__, name.removesuffix(end)), *[END] * name.endswith(end)]
                   for name, i in ids.items()}
        self._build_tree(spelled)
        #: Tokens that merging makes of their own letters; others are never proposed right.
        self.stable = self._find_stable(spelled)

    def _build_tree(self, spelled: dict[int, list[int]]) -> None:
        """Letters of all tokens as a tree: a node is numbered by the step that leads to it."""
        steps, ends = {}, {}
        for i, symbols in spelled.items():
            node = 0
            for x in symbols:
                node = steps.setdefault(node * (END + 1) + x, len(steps) + 1)
            ends[node] = i
        self.steps = pd.Index(np.fromiter(steps, np.int64))
        self.token_at = np.full(len(steps) + 1, -1)
        self.token_at[list(ends)] = list(ends.values())

    def _find_stable(self, spelled: dict[int, list[int]]) -> np.ndarray:
        table = np.full((self.size, max(map(len, spelled.values()))), self.size - 1)
        for i, symbols in spelled.items():
            letters = [x for x in symbols if x != END]
            table[i, :len(letters)] = self.inner[letters]
            if len(letters) < len(symbols):
                table[i, len(letters) - 1] = self.last[letters[-1]]
        return self.merge(table)[:, 0] == np.arange(self.size)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of merging ``a`` with ``b``; NEVER if they don't merge."""
        found = self.pairs.get_indexer((a * self.size + b).ravel()).reshape(a.shape)
        return np.where(found < 0, NEVER, found)

    def merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge every row: always the pair of the lowest rank, the leftmost on a tie.

        Rows are filled up with "no token". All rows take a step at once.
        """
        none, width = self.size - 1, tokens.shape[1]
        out, live, place = tokens.copy(), np.arange(len(tokens)), np.arange(width)
        tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=none)
        ranks = np.pad(self.pair_ranks(tokens[:, :-1], tokens[:, 1:]), ((0, 0), (0, 1)), constant_values=NEVER)
        while len(live):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(live)), at]
            going = low < NEVER
            out[live[~going]] = tokens[~going, :width]
            live, at, low = live[going], at[going], low[going]
            row, shift = np.arange(len(live)), place + (place > at[:, None])
            for x in (tokens, ranks):
                x[:len(live), :width] = np.take_along_axis(x[going], shift, 1)
            tokens, ranks = tokens[:len(live)], ranks[:len(live)]
            tokens[row, at] = self.made[low]
            ranks[row, at] = self.pair_ranks(tokens[row, at], tokens[row, at + 1])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self.pair_ranks(tokens[inner, before], tokens[inner, before + 1])
        return out

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same for one long word, with a heap of the pairs that merge."""
        n = len(tokens)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        ranks = self.pair_ranks(np.array(tokens[:-1]), np.array(tokens[1:]))
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < NEVER)]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j, made = after[i], int(self.made[rank])
            if j < 0 or tokens[i] != self.left[made] or tokens[j] != self.right[made]:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            near = [x for x in (before[i], i) if x >= 0 and after[x] >= 0]
            ranks = self.pair_ranks(np.array([tokens[x] for x in near], int), np.array([tokens[after[x]] for x in near], int))
            for x, rank in zip(near, ranks.tolist()):
                if rank < NEVER:
                    heapq.heappush(heap, (rank, x))
        return [t for t in tokens if t >= 0]

    def propose(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match in every word at once: the words' numbers, in order, and their tokens.

        The last token carries the word's end, so it reaches one step beyond the letters.
        """
        letters = np.append(letters.astype(np.int64), END)
        word, at, end = np.arange(len(starts)), starts.copy(), ends.copy()
        node, best, reached = np.zeros_like(at), np.zeros_like(at), starts.copy()
        owners, tokens = [], []
        while len(word):
            step = node * (END + 1) + np.where(at < end, letters[np.minimum(at, len(letters) - 1)], END)
            node = np.where(at > end, 0, self.steps.get_indexer(step) + 1)
            at += 1
            fits = (self.token_at[node] >= 0) & (node > 0) & (at != end)
            best, reached = np.where(fits, self.token_at[node], best), np.where(fits, at, reached)
            stuck = node == 0
            owners.append(word[stuck])
            tokens.append(best[stuck])
            at = np.where(stuck, reached, at)
            left = ~stuck | (at <= end)
            word, at, end, node, best, reached = (x[left] for x in (word, at, end, node, best, reached))
        owner, token = np.concatenate(owners), np.concatenate(tokens)
        order = np.argsort(owner, kind="stable")
        return owner[order], token[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the letters of ``a`` and ``b`` keeps the boundary between them.

        Goes back in time along the tokens that touched the boundary. A merge
        across it would have happened if it ranks before the merges that took
        those two tokens up; on a tie the left one goes first.
        """
        good = np.ones(len(a), bool)
        left_taken, right_taken = np.full(len(a), NEVER), np.full(len(a), NEVER)
        a, b, live = a.copy(), b.copy(), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            across = self.pair_ranks(x, y)
            crossed = (across < left_taken[live]) & (across <= right_taken[live]) & (across < NEVER)
            good[live[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            goes_left = rx > ry
            left_taken[live] = np.where(goes_left, rx, left_taken[live])
            right_taken[live] = np.where(goes_left, right_taken[live], ry)
            a[live] = np.where(goes_left, self.right[x], x)
            b[live] = np.where(goes_left, y, self.left[y])
            live = live[~crossed & (np.maximum(rx, ry) >= 0)]
        return good

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed tokens of each word of up to ``SHORT`` bytes."""
        letters = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        owner, tokens = self.propose(letters, ends - sizes, ends)
        failing = np.zeros(len(words), bool)
        failing[owner[~self.stable[tokens]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)
        failing[owner[inner[~good[which]]]] = True
        kept = ~failing[owner]
        owners, found = [owner[kept]], [tokens[kept]]
        for low, high in ((0, 8), (8, 16), (16, SHORT)):
            some = np.flatnonzero(failing & (sizes > low) & (sizes <= high))
            place = np.arange(high)
            spelled = self.inner[letters[np.minimum((ends - sizes)[some, None] + place, len(letters) - 1)]]
            spelled[place >= sizes[some, None]] = self.size - 1
            spelled[np.arange(len(some)), sizes[some] - 1] = self.last[letters[ends[some] - 1]]
            merged = self.merge(spelled)
            filled = merged != self.size - 1
            owners.append(np.repeat(some, filled.sum(1)))
            found.append(merged[filled])
        owner = np.concatenate(owners)
        packed = np.concatenate(found)[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_long(self, word: bytes) -> bytes:
        """The packed tokens of a word of any size."""
        letters = np.frombuffer(word, np.uint8)
        return np.array(self.merge_long([*self.inner[letters[:-1]].tolist(), int(self.last[letters[-1]])]), "<u4").tobytes()


class Encoder:
    """Encodes texts, decodes tokens and remembers the pieces it has met."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self.names = pa.array(self.vocabulary.names)
        self.known: dict[str, bytes] = {}

    def _words(self, piece: str) -> list[str]:
        """Words of a piece of text in lower case; special tokens stay, after a space."""
        if piece and max(piece) < "ɐ" and (lower := piece.lower()).isalpha():
            return [lower]  # Latin letters alone are one word, and composed already
        v, out, at = self.vocabulary, [], 0
        for m in v.special_pattern.finditer(piece) if "<" in piece else ():
            out += self._plain(piece[at:m.start()])
            out.append(" " + m[0])
            at = m.end()
        return out + self._plain(piece[at:])

    def _plain(self, text: str) -> list[str]:
        # Lower case goes letter by letter: a sigma at a word's end is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.vocabulary.pattern.findall(text)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        v = self.vocabulary
        coded = {w: pack("<I", v.special[w[1:]]) for w in words if w[0] == " "}
        plain = {w: w.encode() for w in words if w[0] != " "}
        short = [w for w, letters in plain.items() if len(letters) <= SHORT]
        coded |= {w: v.encode_long(letters) for w, letters in plain.items() if len(letters) > SHORT}
        if short:
            coded |= zip(short, v.encode_words([plain[w] for w in short]))
        return coded

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each of these different pieces."""
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        parts = [self._words(pieces[i]) for i in new]
        words = self._encode_words(list(set(chain.from_iterable(parts))))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for i, part in zip(new, parts):
            found[i] = words[part[0]] if len(part) == 1 else b"".join(map(words.__getitem__, part))
            if len(pieces[i]) <= LONGEST_REMEMBERED:
                self.known[pieces[i]] = found[i]
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        # White space separates words whatever surrounds it, so each piece is encoded alone, and
        # equal pieces of a batch once.
        pieces = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        codes = pieces.flatten().dictionary_encode()
        ids = pa.array(self._encode_pieces(codes.dictionary.to_pylist()), pa.binary())
        return joined(ids.take(codes.indices), pieces.offsets)

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The text of each row of packed ids: its tokens, joined by single spaces."""
        tokens = pc.fill_null(tokens, b"")
        sizes = pc.binary_length(tokens).to_numpy(zero_copy_only=False) // 4
        ids = np.frombuffer(b"".join(tokens.to_pylist()), "<u4").astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.names.take(pa.array(ids))), " ")


def joined(parts: pa.Array, offsets: pa.Array) -> pa.Array:
    """Join runs of neighbouring binary values; ``offsets`` says where each run starts and the last ends."""
    ends = np.frombuffer(parts.buffers()[1] or bytes(4), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(ends[offsets.to_numpy()]), parts.buffers()[2] or pa.py_buffer(b"")])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder that the tasks of a Python worker share, one after another."""
    return Encoder(definition)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """Encode every whole text: the id column and ``tokens``, packed ids.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    form in which training shards store them. ``with_decoded`` adds ``decoded``,
    the text that ``decode`` makes of them, in the same step. A NULL text counts as empty and
    an empty text has no tokens. Repeated rows are each encoded; other columns
    are not returned; an empty table gives an empty one. ``tokenizer_file`` is read once, where the job starts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for rows in slices(batches, text_col):
            out = {id_col: rows.column(0), "tokens": encoder.encode(rows.column(1))}
            if with_decoded:
                out["decoded"] = encoder.decode(out["tokens"])
            yield pa.record_batch(out)

    chosen = docs.select(id_col, text_col)
    return chosen.mapInArrow(run, f"`{id_col}` {chosen.schema[0].dataType.simpleString()}, tokens binary"
                             + ", decoded string" * with_decoded)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """Turn packed ids back into text: the columns of ``encode`` and ``decoded``.

    Tokens are joined by single spaces and keep their word-end marks, as the
    tokenizer file names no decoder; special tokens are kept. NULL tokens give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for rows in slices(batches, "tokens"):
            yield pa.record_batch([*rows.columns, encoder.decode(rows.column(1))],
                                  names=[id_col, "tokens", "decoded"])

    chosen = encoded.select(id_col, "tokens")
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, tokens binary, decoded string")

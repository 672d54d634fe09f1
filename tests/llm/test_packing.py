"""Packing against placing pieces one by one, and its token pieces against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from panelkit.llm import packing
from panelkit.llm.scratch import Scratch


def one_by_one(lengths, capacity):
    """Number of sequences when each piece, longest first, goes where the least room takes it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def check_places(rows, capacity):
    """No gap and no overlap in any sequence; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_plan_uses_as_many_sequences_as_placing_one_by_one():
    rng = random.Random(1)
    for capacity in (1, 7, 64, 100):
        for _ in range(30):
            lengths = [min(capacity, int(rng.paretovariate(0.7))) for _ in range(rng.randrange(300))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            plan = packing.plan_sequences(counts, capacity)
            last = {n: [r for r in plan.tolist() if r[0] == n] for n in counts}
            used = set()
            for n, runs in last.items():
                for run, after in zip(runs, [r[1] for r in runs[1:]] + [counts[n]]):
                    used |= {run[2] + i // run[4] for i in range(after - run[1])}
            assert len(used) == one_by_one(lengths, capacity)


def test_every_row_gets_a_place_of_its_own(spark):
    rng = random.Random(2)
    # Made up: a third of the pieces have the same length, some have none that fits.
    lengths = [5] * 400 + [rng.randrange(1, 51) for _ in range(800)]
    odd = [(None, None, "x"), (1, 0, "x"), (2, 51, None), (3, -4, "x")]
    rows = [(i // 2, n, "clash") for i, n in enumerate(lengths)] + odd
    pieces = spark.createDataFrame(rows, "id long, length int, number string").withColumnRenamed("number", "offset")
    got = packing.pack(pieces.selectExpr("*", "'kept' slice"), ["id"], Scratch(spark), capacity=50).collect()
    placed = [r for r in got if r.sequence_id is not None]
    assert len(got) == len(rows) and sorted(r.length for r in placed) == sorted(lengths)
    assert {r.slice for r in got} == {"kept"}
    assert check_places(placed, 50) == one_by_one(lengths, 50)
    assert packing.pack(pieces.limit(0), ["id"], Scratch(spark)).collect() == []


def test_pieces_hold_all_tokens_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["one two three", None, "", "word " * 40_000, "a b c d e f g", "a b c d e f g h", "x" * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in sorted(packing.token_pieces(docs, path, capacity=8).collect()):
        ids = np.frombuffer(bytes(r.tokens), "<u4").tolist()
        known = found.setdefault(r.doc_id, [])
        assert (r.start, r.length, r.piece) == (len(known), len(ids), len(known) // 8)
        known += ids
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}

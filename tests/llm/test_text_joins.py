"""Joins between texts, against comparisons of every pair. All texts are made up."""

import random

import pytest

from panelkit.llm import leaks, passages, repeated_lines, similar
from panelkit.llm.scratch import Scratch

DOCS = "doc_id long, text string, a string, component string"


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def near_copies(rng, n_groups=12, copies=6):
    """Groups of texts that differ in a few words, and odd rows."""
    texts = []
    for _ in range(n_groups):
        base = prose(rng, rng.choice([3, 12, 60, 200]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(words))
    return [*texts, texts[0], texts[0].upper(), None, "", " \n\t", None, "one", "one", "ONE two"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)


def components(n, linked):
    label = list(range(n))
    while True:
        lower = list(label)
        for a, b in linked:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == label:
            return label
        label = lower


@pytest.mark.parametrize("block", [1_000, 4])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    texts = near_copies(random.Random(5))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    linked = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i])
              if x & y and 100 * len(x & y) >= 85 * len(x | y)]
    expected = {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(len(texts), linked)))}
    got = similar.similar_documents(frame(spark, texts), Scratch(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert similar.similar_documents(none, Scratch(spark)).count() == 0
    assert passages.shared_passages(none, Scratch(spark)).count() == 0
    assert repeated_lines.drop_repeated_lines(none, Scratch(spark)).count() == 0
    assert leaks.find_leaks(none, items).count() == 0


def test_every_shared_passage_of_fifty_words_is_found(spark):
    rng = random.Random(8)
    shared = [prose(rng, 50, 5000) for _ in range(6)]
    boilerplate = prose(rng, 10, 5000)
    texts, expected = [], set()
    for i in range(40):
        words = prose(rng, rng.randrange(30, 200), 5000) + boilerplate + prose(rng, 30, 5000)
        if i % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at] = shared[i % 6]
            expected.add(i)
        texts.append(" ".join(words))
    got = passages.shared_passages(frame(spark, [*texts, None, "", "short"]), Scratch(spark)).collect()
    assert {r.doc_id for r in got} == expected
    assert {r.doc_id for r in got if not r.removed} == {0, 3}
    assert all(r.n_words >= passages.LENGTH for r in got)


def test_lines_with_a_changed_word_are_found_as_comparing_all_of_them_does(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        line = prose(rng, rng.randrange(52, 61), 5000)
        changed = list(line)
        changed[len(line) // 2] = "changed"
        for words in (line, changed):
            texts.append("\n".join(" ".join(w) for w in (prose(rng, 20, 5000), words, prose(rng, 70, 5000))))
    texts += ["\n\n", "\n" + " ".join(prose(rng, 50, 5000)), " ".join(prose(rng, 3000, 5000))]
    owners = {}
    for i, text in enumerate(texts):
        for line in map(str.split, text.split("\n")):
            if len(line) >= 50:
                owners[i, len(owners)] = {tuple(line[k:k + 5]) for k in range(len(line) - 4)}
    rows = list(owners.items())
    expected = {b for k, ((a, _), x) in enumerate(rows) for (b, _), y in rows[k + 1:]
                if a != b and len(x & y) >= 0.8 * len(x | y)}
    assert len(expected) == 300
    got = passages.shared_passages(frame(spark, texts), Scratch(spark)).collect()
    removed = {r.doc_id for r in got if r.removed}
    assert removed <= expected and len(removed) >= 0.9 * len(expected)
    whole = {r.doc_id for r in got if r.removed and r.first_word == 20 and r.n_words >= 52}
    assert len(whole) >= 0.9 * len(expected)


def test_passages_in_crowded_bands_are_compared_with_one_another(spark):
    rng = random.Random(3)
    base = prose(rng, passages.LENGTH, 5000)
    texts = []
    for i in range(60):
        words = list(base)
        for at in rng.sample([0, 1, 2, 3, 20, 21, 22, 23], 2):
            words[at] = f"x{rng.randrange(3)}"
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    cut = sorted(passages.cut_paragraphs(docs.select("doc_id", "text"), passages.bands_for(0.8, passages.ROWS, 0.95)).collect())
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    near = lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    linked = [(i, j) for i in range(60) for j in range(i) if set(cut[i].bands) & set(cut[j].bands) and near(i, j)]
    leads = {b: min((r.whole, r.doc_id) for r in cut if b in r.bands)[1] for r in cut for b in r.bands}
    equal = [(i, j) for i in range(60) for j in range(i) if sets[i] == sets[j]]
    by_lead = [(r.doc_id, leads[b]) for r in cut for b in r.bands if near(r.doc_id, leads[b])]
    expected = components(60, linked)
    assert components(60, by_lead + equal) != expected
    got = passages.shared_passages(docs, Scratch(spark)).collect()
    assert {r.doc_id for r in got if r.removed} == {i for i, c in enumerate(expected) if i != c}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("options", [{}, {"max_edits": 1}, {"max_edits": 3}])
def test_repeated_lines_match_all_pairs(spark, options):
    rng = random.Random(len(options))
    most = options.get("max_edits", 2)
    lines = []
    for n in [*range(22, 40, 3), *range(46, 54), *range(97, 104), 130]:
        base = [rng.choice("abcdé ") for _ in range(n)] + ["x"]
        for _ in range(4):
            line = list(base)
            for _ in range(rng.randrange(most + 2)):
                at = rng.randrange(len(line) - 1)
                line[at:at + rng.randrange(2)] = rng.choice(["", "a", "b"])
            lines.append("".join(line).strip())
    near = lambda x, y: distance(x, y) <= min(most, 1 + min(len(x), len(y)) // 50)
    linked = [(i, j) for i, x in enumerate(lines) for j, y in enumerate(lines[:i])
              if x == y or min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) <= most and near(x, y)]
    expected = [i != c for i, c in enumerate(components(len(lines), linked))]
    got = repeated_lines.drop_repeated_lines(frame(spark, lines), Scratch(spark), **options).collect()
    assert [r.n_removed == 1 for r in sorted(got)] == expected


def test_frequent_lines_go_whatever_their_share(spark):
    notice = "This notice stands on every page of the site."
    own = [f"Page {i} says something of its own, {i * 7919} times over, at some length." for i in range(9)]
    texts = [f"{notice}\n\n{line}" for line in own] + [f"\n{notice}\n", f"{notice}\nShort.", None, "", "\n"]
    got = sorted(repeated_lines.drop_repeated_lines(frame(spark, texts), Scratch(spark), carry=("component",)).collect(),
                 key=lambda r: r.doc_id)
    assert got[0].text == texts[0] and got[1].text == f"\n{own[1]}"
    assert [r.text for r in got[9:]] == ["", "Short.", *texts[11:]]
    assert [r.n_removed for r in got] == [0] + [1] * 10 + [0] * 3
    assert [r.n_lines for r in got] == [2] * 9 + [1, 2, 0, 0, 0] and got[0].component == "clash"


def test_leaks_are_found_when_parts_were_moved(spark):
    rng = random.Random(2)
    items = [prose(rng, 40, 9000) for _ in range(5)]
    filler = lambda: prose(rng, 60, 9000)
    texts = [filler() + items[0] + filler(), filler() + items[1][20:] + filler() + items[1][:20],
             filler() + items[2][:15] + filler(), filler()]
    table = [(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, ""), (9, "w1 w2")]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    docs = frame(spark, [", ".join(t).upper() for t in texts] + [None, ""])
    for block_chars in (16_000_000, 300):
        found = leaks.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(0, 0, 1.0), (1, 1, 1.0)]
        assert sorted(len(r.tiles) for r in found) == [1, 2]

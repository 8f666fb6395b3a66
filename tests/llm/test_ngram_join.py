from __future__ import annotations

import random

import numpy as np

from procura.llm import ngram_join, signature_tree
from procura.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, n):
    words = [w.lower() if w.isascii() else w for w in (text or "").split()]
    if len(words) <= n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def components(rows, n, part, whole):
    sets, root = {i: shingles(text, n) for i, text, _ in rows}, {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in root}


def built_rows():
    """Made-up texts: groups of near copies around the threshold, exact copies and odd rows."""
    draw = random.Random(5)
    rows, i = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, "one", "x"), (5, "ONE", "x"), (6, "one two", None)], 10
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([12, 40, 150, 600]))]
        for _ in range(10):
            words = list(base)
            for _ in range(draw.randrange(0, max(2, len(words) // 40))):
                words[draw.randrange(len(words))] = f"w{draw.randrange(400)}"
            rows.append((i, " ".join(words), "x"))
            i += 1
    return rows


def test_components_equal_brute_force(spark, monkeypatch):
    rows = built_rows()
    wanted = components(rows, 4, 85, 100)
    docs = spark.createDataFrame(rows, SCHEMA)
    for block in (ngram_join.BLOCK_NGRAMS, 700):  # the second spreads the larger groups over blocks
        monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
        got = ngram_join.ngram_jaccard_join(docs, 4, (85, 100)).collect()
        assert {r.doc_id: r.component_id for r in got} == wanted
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, 4)) for i, t, _ in rows}
    assert len(set(wanted.values())) < len(rows) - 20


def test_unlinked_pages_of_one_template_are_compared_in_bounded_tasks(spark, monkeypatch):
    # Made-up pages: 70% template, the rest their own words; every twentieth page is a near copy of the one before it.
    draw, rows = random.Random(8), []
    template = [f"t{i}" for i in range(160)]
    for i in range(200):
        own = [f"p{draw.randrange(10**6)}" for _ in range(40)] if i % 20 else own[:-1] + ["new"] if i else ["first"] * 40
        rows.append((i, " ".join(template + own), "x"))
    docs, largest, links = spark.createDataFrame(rows, SCHEMA), [], ngram_join._links

    def measured(members, *rest):
        groups = [c for c in ("leader", "block", "other") if c in members.columns]
        largest.append(members.groupBy(*groups).count().agg({"count": "max"}).first()[0])
        return links(members, *rest)

    monkeypatch.setattr(ngram_join, "_links", measured)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 4000)  # about 20 pages
    got = ngram_join.ngram_jaccard_join(docs, 4, (85, 100)).collect()
    wanted = components(rows, 4, 85, 100)
    assert {r.doc_id: r.component_id for r in got} == wanted and len(set(wanted.values())) == 191
    assert len(largest) == 2 and max(largest) <= 45


def test_tree_compares_only_different_sides():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 1, 2, 3)] * 10
    sides = [1, 1, 2, 2] * 10
    links = signature_tree.tree_links(sets, list(range(40)), (85, 100), sides)
    assert len(links) == 39 and all(sides[a] != sides[b] for a, b in links)
    assert signature_tree.tree_links(sets, list(range(40)), (85, 100), [1] * 40) == []


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join.ngram_jaccard_join(empty).count() == 0
    rows = spark.createDataFrame([(7, "a b c d e f", "x"), (7, "a b c d e f", "x"), (None, "a b c d e f", "x")], SCHEMA)
    got = ngram_join.ngram_jaccard_join(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (7, 7), (7, 7)]


def test_tree_finds_every_link_and_skips_known_groups():
    draw = np.random.default_rng(1)
    base = np.unique(draw.integers(0, 2**63, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate((base[i:], draw.integers(0, 2**63, i, dtype=np.uint64)))) for i in range(60)]
    links = signature_tree.tree_links(sets, list(range(60)), (85, 100))
    joined = {p for link in links for p in link}
    near = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j
            and 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
    assert joined == near and len(links) < 60
    assert signature_tree.tree_links(sets, [0] * 60, (85, 100)) == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}}

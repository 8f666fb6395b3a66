from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from procura.llm.lexical_search import ranked_search
from procura.llm.phrase_index import contamination, phrase_matches, positional_index
from procura.llm.spelling import near_words, spelling_variants
from procura.llm.staging import staged
from procura.llm.terms import text_terms

DOCS, ITEMS = "doc_id long, text string, id int", "item_id long, text string, score int"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of few words, so that passages, ties and near misses are common."""
    draw = random.Random(11)
    words = ["the", "Of", "an", "été", "Über", "x1", "naïve", "zebra", "42", "Àb", "rare", "quokka"]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))

    items = [(i, text(draw.choice([0, 3, 8, 12, 14, 30])), 0) for i in range(40)] + [(5, text(11), 1), (None, text(12), 2), (99, None, 3)]
    docs = [(i, text(draw.randrange(60)), 0) for i in range(300)]
    docs += [(300 + i, text(9) + (items[i][1] or "") + " " + text(5), 0) for i in range(40)]
    docs += [(300, docs[300][1], 0), (None, docs[300][1], 1), (900, None, 0), (901, "", 0), (902, "?!", 0), (903, text(5000), 0)]
    return docs, items


def test_passages_match_a_plain_search(spark, corpus):
    docs, items = corpus
    windows = defaultdict(set)
    for item, text, _ in items:
        terms = terms_of(text)
        for i in range(max(len(terms) - 9, 1) if terms else 0):
            windows[tuple(terms[i:i + 10])].add(item)
    wanted = []
    for doc, text, _ in docs:
        terms, hit, found = terms_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(terms) - size + 1):
                ids = windows.get(tuple(terms[i:i + size]))
                if ids:
                    hit.update(range(i, i + size))
                    found |= ids
        wanted.append((doc, len(terms), len(hit), sorted(str(i) for i in found if i is not None)))
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == sorted(wanted, key=str)
    assert sum(hit > 0 for _, _, hit, _ in wanted) > 30


def test_words_may_lie_between_those_of_a_loose_match(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "x one two three four x", 0), (2, "one y two three z four", 0),
                                  (3, "one y y two y three four", 0), (4, "four three two one", 0), (5, "three four", 0)], DOCS)
    items = spark.createDataFrame([(7, "One two, three four", 0)], ITEMS).select("item_id", text_terms("text").alias("terms"))
    index = staged(positional_index(docs, items.select(F.explode("terms").alias("term"))), "index")
    found = phrase_matches(index, items, slop=2).select("id", "item_id", "start", "end", "exact").collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1, 5, True), (2, 7, 0, 6, False)]


def test_search_ranks_like_scoring_every_document(spark, corpus):
    docs, items = corpus
    counts = [(doc, Counter(terms_of(text))) for doc, text, _ in docs if doc is not None and terms_of(text)]
    total, words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    queries = defaultdict(set)
    for item, text, _ in items:
        if item is not None:
            queries[item].update(terms_of(text))
    wanted = []
    for item, terms in queries.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc))
        wanted += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:7])]
    got = ranked_search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=7).collect()
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_spelling_variants_match_comparing_all_words(spark):
    # Made-up words of few letters, so that many are one edit apart.
    draw = random.Random(3)
    words = ["".join(draw.choice("aQé") for _ in range(draw.randrange(4, 7))) for _ in range(150)]
    docs = [(i, " ".join(words[int(150 * draw.random() ** 4)] for _ in range(40)) + "1a,", 0) for i in range(300)]
    docs += [(1, docs[1][1], 1), (None, "abababa ababab", 0), (7, None, 0), (8, "", 0), (9, "a" * 50 + "é" * 3000, 0)]
    counts = Counter(lower(run) for _, text, _ in docs for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def one_edit(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    near = {w: [o for o in known if one_edit(w, o)] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form[word] = best if best and known[best] >= 2 * known[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    wanted = [(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()]
    got = spelling_variants(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert any(form[w] and form[form[w]] for w in known)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a few words", 0)], DOCS)
    asked = spark.createDataFrame([(1, "a few words", 0)], ITEMS)
    assert contamination(docs, asked).count() == 0
    assert [(r.n_words, r.n_hit) for r in contamination(some, items).collect()] == [(3, 0)]
    assert ranked_search(docs, asked).count() == ranked_search(some, items).count() == 0
    assert spelling_variants(docs).count() == 0


def test_neighbourhoods_of_words_are_never_broadcast(spark):
    pairs = near_words(spark.createDataFrame([("apple", 3), ("apples", 4), ("pear", 5)], "word string, n long"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.other) for r in pairs.collect()} == {("apple", "apples"), ("apples", "apple")}

"""Ranked search for terms, with posting lists cut into blocks of similar documents.

Each block keeps, per term, the largest impact that any of its documents has.  The sum of these over a query's terms
bounds the score of every document in the block, so a block is left out only if none of its documents can be among the
best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.staging import staged
from procura.llm.terms import passes, term_filter, term_hashes, text_terms

BLOCK_DOCUMENTS = 32  # documents of a block, on average
GROUP_CELLS = 16_000_000  # documents times query terms that one index covers
QUERY_TERMS = 50_000  # terms of the queries that are answered in one pass
SKETCH = 8  # numbers that stand for a document when its likeness to others is judged


def term_vectors(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``size`` (its number of terms) and those in ``terms(term)`` with counts."""
    passed = docs.sparkSession.sparkContext.broadcast(term_filter(terms))

    @F.pandas_udf("size long, terms array<long>, counts array<int>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = term_hashes(text)
            found, counts = np.unique(hashes[passes(hashes, passed.value)], return_counts=True)
            rows.append((len(hashes), found, counts.astype(np.int32)))
        return pd.DataFrame(rows, columns=["size", "terms", "counts"])

    return docs.select("doc_id", vector("text").alias("v")).select("doc_id", "v.*")


class BlockedPostings:
    """Posting lists of a group of documents, given as one row of impacts each and one column per term.

    ``partners`` holds, for each term, the sorted terms of all queries with it.  Only their impacts are summarised.
    """

    def __init__(self, impacts: np.ndarray, partners: list[np.ndarray]) -> None:
        self.impacts, self.partners = impacts, partners
        signs = np.random.default_rng(5).choice(np.float32([-1, 1]), (impacts.shape[1], SKETCH))
        sketch = impacts.astype(np.float32) @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.most = impacts.max(axis=0, initial=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.cells = 0

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term, by block; the block of each; every block's largest impacts of the partners."""
        if term not in self.lists:
            documents = np.flatnonzero(self.impacts[:, term])
            centres = self.sketch[documents[::BLOCK_DOCUMENTS]]
            block = (self.sketch[documents] @ centres.T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            documents, block = documents[order], block[order]
            new = np.append(True, block[1:] != block[:-1])
            summary = np.maximum.reduceat(self.impacts[np.ix_(documents, self.partners[term])], np.flatnonzero(new))
            if self.cells > GROUP_CELLS:  # summaries are made anew when needed again
                self.lists, self.cells = {}, 0
            self.cells += summary.size
            self.lists[term] = documents, np.cumsum(new) - 1, summary
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer ``best`` every document whose score may be among its highest."""
        order = np.argsort(-(self.most[terms] * weights), kind="stable")
        terms, weights = terms[order], weights[order]
        # No document without the terms before this one can score more than the terms from here on allow.
        reach = np.cumsum((self.most[terms] * weights)[::-1])[::-1]
        seen = np.zeros(len(self.impacts), dtype=bool)
        for term, most in zip(terms, reach):
            if most == 0 or most < best.least:
                return
            documents, block, summary = self.blocks(term)
            bounds = summary[:, np.searchsorted(self.partners[term], terms)] @ weights
            # The most promising blocks go first, as they raise what the others must reach.
            first = np.zeros(len(bounds), dtype=bool)
            first[np.argsort(-bounds, kind="stable")[:1 + best.k // BLOCK_DOCUMENTS]] = True
            for chosen in (first, ~first):
                members = documents[(chosen & (bounds >= best.least))[block]]
                members = members[~seen[members]]
                if len(members):
                    seen[members] = True
                    best.offer(members, self.impacts[np.ix_(members, terms)] @ weights)


class Best:
    """The ``k`` highest scores so far, ties to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.names = self.ids

    def offer(self, places: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids = np.concatenate((self.ids, self.names[places[good]]))
        scores = np.concatenate((self.scores, scores[good]))
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _searcher(queries: pd.DataFrame, k: int, documents: int, words: int):
    """Search of all ``queries(item, terms, dfs)`` in frames of :func:`term_vectors`."""
    known, df = np.unique(np.concatenate(queries["terms"].to_numpy()), return_index=True)
    df = np.concatenate(queries["dfs"].to_numpy())[df]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    wanted = [np.searchsorted(known, terms) for terms in queries["terms"]]
    together = pd.DataFrame({"term": np.concatenate(wanted), "query": np.repeat(np.arange(len(wanted)), [len(t) for t in wanted])})
    partners = [np.unique(np.concatenate([wanted[query] for query in group])) for _, group in together.groupby("term")["query"]]
    rows = max(GROUP_CELLS // len(known), 64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in wanted]
        for frame in frames:
            for first in range(0, len(frame), rows):
                group = frame.iloc[first:first + rows]
                row = np.repeat(np.arange(len(group)), [len(terms) for terms in group["terms"]])
                terms, counts = (np.concatenate(group[name].to_numpy()) for name in ("terms", "counts"))
                column = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                length = 50 + 50 * group["size"].to_numpy() * documents // words
                counts = counts.astype(np.int64)
                impact = 1_000_000_000 * counts // (1000 * counts + 20 * length[row])
                true = known[column] == terms
                impacts = np.zeros((len(group), len(known)), dtype=np.int32)
                impacts[row[true], column[true]] = impact[true]
                postings, names = BlockedPostings(impacts, partners), group["doc_id"].to_numpy()
                for terms, found in zip(wanted, best):
                    found.names = names
                    postings.search(terms, weights[terms], found)
        for item, found in zip(queries["item"], best):
            yield pd.DataFrame({"item": item, "doc_id": found.ids, "score": found.scores})

    return search


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that score highest for each of ``queries(item_id, text)``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A document's score is the
    sum over a query's different terms of the term's weight (rare terms weigh more) times its saturated frequency in the
    document (long documents count less), all in whole numbers:

        weight    = floor(1000 ln((2 N + 2) / (2 df + 1)))
        frequency = 1000000000 tf div (1000 tf + 20 m),   m = 50 + (50 n N) div L

    for ``N`` documents with terms, ``L`` terms in all of them, ``n`` in this one and ``df`` documents with the term.

    Columns ``item_id``, ``rank`` (from 1, equal scores by ``doc_id``), ``doc_id`` and ``score``, which is above 0.
    Queries that share an id are one; those without an id or a term known to a document find nothing.  Rows without a
    ``doc_id`` or terms take no part, repeated rows each take one.  Other columns are ignored.
    """
    item_type = dict(queries.dtypes)["item_id"]
    asked = queries.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), F.explode(text_terms("text")).alias("term")).distinct()
    asked = staged(asked, "queries")
    vectors = staged(term_vectors(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), asked).where(
        "size > 0"), "vectors")
    total = vectors.agg(F.count("*").alias("documents"), F.sum("size").alias("words")).first()
    dfs = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    asked = staged(asked.join(dfs, "term"), "queries")
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    found = None
    for block in range(blocks):  # each is of bounded size, however many queries there are
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(
            F.collect_list(F.struct("term", "df")).alias("t")).select(
            "item", F.col("t.term").alias("terms"), F.col("t.df").alias("dfs")).toPandas()
        if len(part):
            best = vectors.mapInPandas(_searcher(part, k, total["documents"], total["words"]),
                                       "item string, doc_id long, score long")
            found = best if found is None else found.union(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item string, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").cast(item_type).alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

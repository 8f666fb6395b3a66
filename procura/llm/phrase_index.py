"""Passages of test sets in training texts, found with a positional inverted index.

The index holds, for each group of documents, where every term of the test texts occurs.  A passage is looked up by
its rarest term; the lists of the terms around it are then intersected at their distance from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.staging import staged
from procura.llm.terms import passes, term_filter, term_hashes, text_terms

GROUP_TERMS = 500_000  # terms of the documents that share posting lists, but for a longer single document
BLOCK_WINDOWS = 100_000  # windows looked up at once; further ones take another pass over the index
INDEX = ("ids array<long>, starts array<int>, terms array<long>, ends array<int>, positions array<int>")
MATCHES = "id long, number long, place int, item string, start int, end int, exact boolean"
_GROUP, _PLACE_BITS = np.int64(1) << np.int64(32), np.int64(32)


def _lists(column: np.ndarray | pa.Array) -> pa.Array:
    """``column`` as the only row of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column))


def positional_index(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Posting lists of ``terms(term)`` in all documents, one row per group of neighbouring documents.

    Places count the terms of the group: document ``ids[i]`` takes those from ``starts[i]`` up to ``starts[i + 1]``.
    ``positions`` holds the places of each of ``terms`` in turn, up to its entry in ``ends``.
    """
    passed = docs.sparkSession.sparkContext.broadcast(term_filter(terms))

    def group(ids: pa.Array, hashes: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.concatenate(([0], np.cumsum([len(h) for h in hashes]))).astype(np.int32)
        every = np.concatenate(hashes)
        positions = np.flatnonzero(passes(every, passed.value)).astype(np.int32)
        order = np.argsort(every[positions], kind="stable")
        ordered = every[positions][order]
        last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else np.zeros(0, dtype=int)
        columns = [ids, starts, ordered[last], (last + 1).astype(np.int32), positions[order]]
        return pa.RecordBatch.from_arrays([_lists(c) for c in columns], ["ids", "starts", "terms", "ends", "positions"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, hashes, size = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                hashes.append(term_hashes(text.as_py()))
                size += len(hashes[-1])
                if size >= GROUP_TERMS or row + 1 == batch.num_rows:
                    yield group(batch.column(0).slice(first, len(hashes)), hashes)
                    first, hashes, size = row + 1, [], 0

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(index, INDEX)


class Postings:
    """The posting lists of one group, with every occurrence under one sorted key of term and place."""

    def __init__(self, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> None:
        self.terms, self.counts = terms, np.diff(ends, prepend=0)
        self.first = ends - self.counts
        self.keys = np.repeat(np.arange(len(terms)) * _GROUP, self.counts) + positions

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, -1 without one."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def next_to(self, lists: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
        """The nearest occurrence in each list after (``step`` 1) or before (-1) a place; -1 if there is none."""
        wanted = lists * _GROUP + places
        at = np.searchsorted(self.keys, wanted, "right") if step > 0 else np.searchsorted(self.keys, wanted) - 1
        found = self.keys[np.clip(at, 0, len(self.keys) - 1)]
        return np.where((at >= 0) & (at < len(self.keys)) & (found >> _PLACE_BITS == lists), found - lists * _GROUP, -1)


def _occurrences(postings: Postings, windows: np.ndarray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
    """Window, first and last place of all occurrences with at most ``slop`` terms in between.

    ``windows`` has one row of terms each, of which the first ``sizes`` count.
    """
    lists = postings.lists(windows)
    inside = np.arange(windows.shape[1]) < sizes[:, None]
    live = np.flatnonzero(((lists >= 0) | ~inside).all(axis=1))
    if not len(live):
        return (np.zeros(0, dtype=np.int64),) * 3
    lists, sizes = lists[live], sizes[live]
    counts = np.where(inside[live], postings.counts[lists], np.iinfo(np.int64).max)
    rarest = counts.argmin(axis=1)
    anchor = lists[np.arange(len(live)), rarest]
    times = postings.counts[anchor]
    row = np.repeat(np.arange(len(live)), times)
    within = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    low = postings.keys[postings.first[anchor[row]] + within] - anchor[row] * _GROUP
    high = low.copy()
    for distance in range(1, windows.shape[1]):
        for step in (1, -1):
            at = rarest[row] + step * distance
            open_ = (at >= 0) & (at < sizes[row])
            edge = (high if step > 0 else low).copy()
            edge[open_] = postings.next_to(lists[row[open_], at[open_]], edge[open_], step)
            low, high = (low, edge) if step > 0 else (edge, high)
            # The terms found so far reach from the first of these to the last.
            last = np.minimum(rarest[row] + distance, sizes[row] - 1)
            first = np.maximum(rarest[row] - (distance if step < 0 else distance - 1), 0)
            keep = (edge >= 0) & (high - low - (last - first) <= slop)
            row, low, high = row[keep], low[keep], high[keep]
    return live[row], low, high


def _merged(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping spans of the same item as one."""
    order = np.lexsort((starts, items))
    base = items[order] * _GROUP
    first, last = base + starts[order], np.maximum.accumulate(base + ends[order])
    new = np.flatnonzero(np.append(True, first[1:] >= last[:-1]))
    return items[order][new], starts[order][new], last[np.append(new[1:], len(order)) - 1] - base[new]


def phrase_matches(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Where the texts of ``items(item_id, terms)`` occur in a written :func:`positional_index`.

    A window is ``window`` successive terms of an item, or all of them if it has fewer.  It occurs where its terms
    follow each other with at most ``slop`` others in between.  Overlapping occurrences of an item's windows are one
    match.  Columns: ``id``; ``number`` and ``place``, the document's group and place in it; ``item_id``; ``start`` and
    ``end``, places in the document's terms, end exclusive; and ``exact``, whether nothing lies in between.
    """
    item_type = dict(items.dtypes)["item_id"]
    cut = F.when(F.size("terms") <= window, F.array("terms")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size("terms") - window + 1), lambda i: F.slice("terms", i, window)))
    windows = staged(items.where(F.size("terms") > 0).select(
        F.col("item_id").cast("string").alias("item"), F.explode(cut).alias("terms")).distinct(), "windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    numbered = _numbered(index)
    found = None
    for block in range(max(blocks, 1)):  # each is of bounded size, however long the test sets are
        part = windows.where(F.pmod(F.xxhash64("item", "terms"), F.lit(max(blocks, 1))) == block).toPandas()
        matches = numbered.mapInArrow(_searcher(part, window, slop),
                                      MATCHES)
        found = matches if found is None else found.union(matches)
    return found.select("id", "number", "place", F.col("item").cast(item_type).alias("item_id"), "start", "end", "exact")


def _numbered(index: DataFrame) -> DataFrame:
    """The index with a number for each group, made from the place where it is written."""
    return index.select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("number"))


def _searcher(part: pd.DataFrame, window: int, slop: int):
    items, names = pd.factorize(part["item"], use_na_sentinel=False)
    sizes = np.array([len(terms) for terms in part["terms"]], dtype=np.int64)
    windows = np.zeros((len(part), window), dtype=np.int64)
    for row, terms in enumerate(part["terms"]):
        windows[row, :len(terms)] = terms
    names = [None if pd.isna(name) else str(name) for name in names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = {name: batch.column(name)[row].values for name in batch.schema.names if name != "number"}
                starts = group["starts"].to_numpy()
                postings = Postings(*[group[name].to_numpy() for name in ("terms", "ends", "positions")])
                which, low, high = _occurrences(postings, windows, sizes, slop)
                document = np.searchsorted(starts, low, "right") - 1
                inside = high < starts[document + 1]
                which, low, high = which[inside], low[inside], high[inside] + 1
                exact = high - low == sizes[which]
                for is_exact in (True, False):
                    some = exact == is_exact
                    if not some.any():
                        continue
                    item, start, end = _merged(items[which[some]], low[some], high[some])
                    document = np.searchsorted(starts, start, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        group["ids"].take(pa.array(document)),
                        pa.array(np.full(len(item), batch.column("number")[row].as_py())), pa.array(document.astype(np.int32)),
                        pa.array([names[i] for i in item], pa.string()), pa.array((start - starts[document]).astype(np.int32)),
                        pa.array((end - starts[document]).astype(np.int32)), pa.array(np.full(len(item), is_exact)),
                    ], ["id", "number", "place", "item", "start", "end", "exact"])

    return search


def contamination(docs: DataFrame, tests: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """What of the test texts ``tests(item_id, text)`` each of ``docs(doc_id, text)`` holds.

    Per document: ``n_words``; ``n_hit``, its words inside a window of ``window`` successive words of a test text (the
    whole text if that is shorter); ``items``, the ids of those texts as sorted strings; and ``loose_items``, those of
    which a window occurs only with up to ``slop`` other words in between.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  NULL and empty texts have
    none.  Every row gives a row, repeated ones too.  Test texts that share an id count as one item; words of one
    without an id are hit, but it is not listed.  Without test texts nothing is hit.  Other columns are ignored.
    """
    items = tests.select("item_id", text_terms("text").alias("terms"))
    index = staged(positional_index(docs, items.select(F.explode("terms").alias("term"))), "index")
    matches = phrase_matches(index, items, window, slop)
    # The words of overlapping spans count once: each adds what lies behind the farthest end so far.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("far"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(F.greatest(seen["far"], span["end"]).alias("far"), (
            seen["n"] + F.greatest(span["end"] - F.greatest(seen["far"], span["start"]), F.lit(0))).alias("n")),
        lambda seen: seen["n"])
    name = F.col("item_id").cast("string")
    per_document = matches.groupBy("number", "place").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(F.col("exact"), name)).alias("items"),
        F.collect_set(F.when(~F.col("exact"), name)).alias("loose")).select(
        "number", "place", covered.alias("n_hit"), F.array_sort("items").alias("items"),
        F.array_sort(F.array_except("loose", "items")).alias("loose_items"))
    places = F.posexplode("ids").alias("place", "doc_id")
    rows = _numbered(index).select("number", "starts", places).select(
        "number", "place", "doc_id",
        (F.get("starts", F.col("place") + 1) - F.get("starts", F.col("place"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(per_document, ["number", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("loose_items", none).alias("loose_items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in all documents."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "loose_items")

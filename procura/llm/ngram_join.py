"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-gram sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.scan import spread_running_sums
from procura.llm.components import connected_components
from procura.llm.signature_tree import tree_links
from procura.llm.staging import staged
from procura.llm.words import mixed, ngram_hashes, word_hashes

# A document carries BANDS keys, each made of ROWS minima over its n-grams.  Two documents whose similarity
# is 0.85 share no key with a probability of (1 - 0.85**6)**40 = 6e-9, and far less above that.
BANDS, ROWS = 40, 6
# n-grams compared in one task.  A larger group of candidates is spread over several blocks.
BLOCK_NGRAMS = 1_000_000
_FACTORS = np.random.default_rng(7).integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = np.random.default_rng(8).integers(1, 2**63, (1, ROWS), dtype=np.uint64) | np.uint64(1)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text, with A-Z in lower case."""
    return np.unique(ngram_hashes(word_hashes((text or "").encode().lower()), n))


def _band_keys(grams: np.ndarray) -> np.ndarray:
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.uint32(2**32 - 1))
    for start in range(0, len(low), 4096):
        np.minimum(least, (low[start:start + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    bands = (least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _PLACES
    return mixed(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(n: int):
    @F.pandas_udf("n_shingles long, d1 long, d2 long, bands array<long>")
    def signatures(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams = ngram_set(text, n)
            if not len(grams):
                rows.append((0, None, None, None))
                continue
            digest = np.array([grams.sum(dtype=np.uint64), mixed(grams ^ np.uint64(len(grams))).sum(dtype=np.uint64)])
            rows.append((len(grams), *digest.view(np.int64).tolist(), _band_keys(grams)))
        frame = pd.DataFrame(rows, columns=["n_shingles", "d1", "d2", "bands"])
        return frame.astype({"d1": "object", "d2": "object"})

    return signatures


def _links(members: DataFrame, texts: DataFrame, n: int, share: tuple[int, int]) -> DataFrame:
    """Similar pairs (a, b) inside every (leader, block, other) of ``members``, by node.

    Nodes of equal ``label`` are known to belong together.  Those of equal ``side`` are not compared, unless it is 0.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["node", "text"])
        nodes = group["node"].tolist()
        found = tree_links([ngram_set(t, n) for t in group["text"]], group["label"].tolist(), share,
                           group["side"].to_numpy())
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    # Candidates grow with the corpus, so they are never sent to every task.
    return members.join(texts.hint("merge"), "node").groupBy("leader", "block", "other").applyInPandas(
        compare, "a long, b long")


def _paired_blocks(members: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs of blocks that hold every link of a node that is not ``settled`` with a node of its group.

    ``members(leader, node, n_shingles, label, settled)`` are cut by size into blocks of about ``BLOCK_NGRAMS``, settled
    nodes apart from the others.  Blocks whose sizes are too far apart for a link are not paired, nor are two
    settled ones.
    """
    placed = spread_running_sums(members, ["leader", "settled"], [F.col("n_shingles"), F.col("node")],
                                 {"end": F.col("n_shingles")})
    # Odd numbers are blocks of settled nodes.
    number = 2 * F.floor((F.col("end") - F.col("n_shingles")) / F.lit(BLOCK_NGRAMS)) + F.col("settled").cast("long")
    placed = staged(placed.select("leader", "node", "label", "n_shingles", number.alias("own")), "blocks")
    blocks = placed.groupBy("leader", "own").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    part, whole = share
    pairs = blocks.where("own % 2 = 0").toDF("leader", "block", "low", "high").join(
        blocks.toDF("leader", "other", "other_low", "other_high"), "leader").where(
        (F.col("other") >= F.col("block")) | (F.col("other") % 2 == 1)).where(
        (whole * F.col("high") >= part * F.col("other_low")) & (whole * F.col("other_high") >= part * F.col("low")))
    pairs = staged(pairs.select("leader", "block", "other"), "pairs")
    one = pairs.withColumn("own", F.col("block")).withColumn("side", F.expr("if(block = other, 0, 1)"))
    two = pairs.where("block <> other").withColumn("own", F.col("other")).withColumn("side", F.lit(2))
    return placed.join(one.union(two), ["leader", "own"]).select("leader", "block", "other", "side", "node", "label")


def ngram_jaccard_join(docs: DataFrame, n: int = 5, share: tuple[int, int] = (80, 100), id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when the overlap of their sets of ``n``-word shingles is at least
    ``share[0] / share[1]`` of the union.  Documents with equal sets form one class and are compared
    once.  Classes sharing a band key are candidates; the smallest of them leads the group, and a
    signature tree over the group's n-gram bitmaps finds the links, each confirmed on the exact sets.
    A group too large for one task is spread over blocks that each hold its leader.  Members that are
    then still outside the group's largest component are cut into blocks again, and each of these is
    compared with every block of the group in a task of its own: no link between two members is lost,
    no task holds more than two blocks, and a group of near copies is never paired with itself.  Rows
    that repeat an id count as linked with each other.

    A text of fewer words than ``n`` has its whole sequence as one shingle.  A NULL, empty or blank
    text has 0 shingles and is its own component, as is a row without an id (``component_id`` NULL).
    Repeated rows are copies like any other.  Other columns are ignored.
    """
    own = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    rows = staged(own.select("node", _signatures(n)("text").alias("s")).select("node", "s.*"), "signatures")
    classes = staged(rows.where("node is not null and n_shingles > 0").groupBy("d1", "d2").agg(
        F.min(F.struct("node", "n_shingles", "bands")).alias("c")).select("d1", "d2", "c.*"), "classes")

    keys = classes.select("node", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    groups = keys.join(leaders.drop("last"), "key").select("leader", "node").distinct()
    groups = staged(groups.join(classes.select("node", "n_shingles"), "node"), "groups")
    blocks = groups.groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks"))
    homes = groups.join(blocks, "leader").withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")

    entries = homes.where("node <> leader").select("leader", "block", "node").union(
        homes.where("node = leader").select("leader", everywhere, "node"))
    entries = entries.select("*", F.col("block").alias("other"), F.lit(0).alias("side"), F.col("node").alias("label"))
    links = staged(_links(entries, own, n, share), "links")
    components = staged(connected_components(links), "components")

    spread = homes.where("blocks > 1").join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node"))
    if not spread.isEmpty():
        largest = spread.groupBy("leader", "label").count().groupBy("leader").agg(F.max_by("label", "count").alias("most"))
        members = spread.join(largest, "leader").select(
            "leader", "node", "n_shingles", "label", (F.col("label") == F.col("most")).alias("settled"))
        open_groups = members.where("not settled").select("leader").distinct()
        members = members.join(open_groups, "leader", "left_semi")
        more = staged(_links(_paired_blocks(members, share), own, n, share), "links")
        components = staged(connected_components(links.union(more)), "components")

    named = classes.select("d1", "d2", "node").join(components, "node", "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("component"))
    return rows.join(named, ["d1", "d2"], "left").select(
        F.col("node").alias(id_column), "n_shingles",
        F.when(F.col("node").isNotNull(), F.coalesce("component", "node")).alias("component_id"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, similarity of 0.85 or more."""
    return ngram_jaccard_join(spark.read.parquet(f"{folder}/documents.parquet"), n=4, share=(85, 100))

"""Quality classifier: averaged vectors of hashed words and character n-grams, with a softmax on top.

The vectors are learned together with the output layer by stochastic gradient descent on labelled
documents.  Averaging and the output layer are linear, so for scoring each vector is reduced to the
one number it adds to the difference of the two outputs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.words import ngram_hashes, word_hashes

BUCKETS = 1 << 16
WIDTH = 16  # numbers in a vector
SAMPLE_ROWS = 4000  # most labelled documents to learn from
PASSES, RATE, BATCH = 12, 0.5, 32


def _buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words, of its three- and four-byte sequences, and of words in repeated phrases."""
    data = (text or "").encode()
    words = word_hashes(data)
    codes = np.frombuffer(b" " + data + b" ", dtype=np.uint8).astype(np.uint32)
    three = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    four = three[:-1] | codes[3:] << np.uint32(24)
    found = [(words >> np.uint64(48)).astype(np.uint32), (three * np.uint32(2654435761)) >> np.uint32(16),
             (four * np.uint32(2246822519)) >> np.uint32(16)]
    if len(words) > 5:
        # A phrase that occurred before stands for itself, whatever its words.
        phrases = ngram_hashes(words, 5)
        again = len(phrases) - len(np.unique(phrases))
        found.append(np.full(4 * again, 1, dtype=np.uint32))
    return np.concatenate(found)


def _features(text: Column) -> Column:
    """Buckets of each text and their shares, as packed numbers."""
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            buckets, counts = np.unique(_buckets(text), return_counts=True)
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            rows.append((buckets.astype(np.uint16).tobytes(), shares.tobytes()))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    return F.pandas_udf(count, "buckets binary, shares binary")(text)


def learned_weights(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log-odds of label 1, and their base value.

    ``features`` hold each document's buckets and their shares.  Both labels get the same total weight.
    """
    if not len(labels):
        return np.zeros(BUCKETS, dtype=np.float32), 0.0
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH
    output, base = np.zeros((WIDTH, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    share = np.array([max(1, (labels == 0).sum()), max(1, (labels == 1).sum())]) / max(1, len(labels)) * 2
    for turn in range(PASSES):
        rate = RATE * (1 - turn / PASSES)
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // BATCH)):
            means = np.stack([features[i][1] @ vectors[features[i][0]] for i in batch])
            scores = means @ output + base
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= share[labels[batch], None]
            back = error @ output.T
            output -= rate * means.T @ error
            base -= rate * error.mean(axis=0)
            for row, i in enumerate(batch):
                # A bucket's gradient is scaled up by the text's length, or long texts would hardly be learned from.
                vectors[features[i][0]] -= rate * 20 * features[i][1][:, None] * back[row]
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(base[1] - base[0])


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``held_out``, ``score`` and ``predicted``.

    The classifier learns from ``labels(doc_id, quality)`` of documents that are not ``held_out`` (a condition
    on ``doc_id``), at most ``sample_rows`` of them, chosen by a hash of the id.  Only the text is scored:
    ``score`` is the chance of label 1, and ``predicted`` is 1 from 0.5 on.

    NULL and contradicting labels are not used.  Without any usable label every score is 0.5.  A NULL, empty or
    blank text is scored by its few features, like any other.  Repeated rows get equal scores.
    """
    known = labels.where(~held_out & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("_high")).where("label = _high")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "label")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", _features(F.col("text")).alias("f")).select("doc_id", "label", "f.*").toPandas()
    sample = sample.sort_values(["doc_id", "buckets"]).drop_duplicates("doc_id")
    features = [(np.frombuffer(b, dtype=np.uint16), np.frombuffer(c, dtype=np.float32))
                for b, c in zip(sample["buckets"], sample["shares"])]
    weights, base = learned_weights(features, sample["label"].to_numpy(dtype=np.int64))

    def chance(text: str | None) -> float:
        buckets = _buckets(text)
        return 1 / (1 + np.exp(-(base + (weights[buckets].mean(dtype=np.float64) if len(buckets) else 0.0))))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([chance(text) for text in texts], dtype="float64")

    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids, by their CRC-32, is held out from learning."""
    return quality_scores(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"),
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)

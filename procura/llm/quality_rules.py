"""Quality rules whose cutoffs are certified on labelled documents.

Each rule flags a document by how far a measure exceeds a ladder of fixed limits.  How far down the
ladder to go is decided per language: a rung is used only if the exact binomial test shows, on the
labelled documents, that it rejects no more than a stated share of good ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.staging import staged
from procura.llm.words import ngram_hashes, word_hashes

# Limits of each measure from the loosest rung to the strictest; all are shares, per word or per letter.
LADDER = {
    "symbols": (1.0, 0.5, 0.2, 0.1, 0.05, 0.02),
    "exclamations": (1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "capitals": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_lines": (0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_words": (0.2, 0.15, 0.1, 0.07, 0.05, 0.03),
}
FALSE_REJECTION = 0.02  # largest share of good documents that a stratum's rules may reject
RISK = 0.05  # probability that this is exceeded in any stratum
_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))


def measures(text: str | None) -> tuple[int, int, int, int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated five-word windows, lines,
    exclamation marks and capital letters of a text."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    repeated = 0
    if len(words) >= 5:
        _, which, counts = np.unique(ngram_hashes(words, 5), return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[which] > 1)
        if len(again):
            edges = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(edges, again, 1)
            np.add.at(edges, again + 5, -1)
            repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text) - len(data) + len(data.translate(None, _SPACES)),
            len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), data.count(b"!"), len(data) - len(data.translate(None, _CAPITALS)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations",
            "n_capitals")


def _measured(text: Column) -> Column:
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(text) for text in texts], columns=MEASURES)

    return F.pandas_udf(measure, ", ".join(f"{name} long" for name in MEASURES))(text)


def _rungs() -> Column:
    """How many rungs a document survives: 6 if no rule ever flags it, 0 if the loosest one does."""
    values = {
        "symbols": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "exclamations": F.col("n_exclamations") / F.greatest("n_words", F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }
    survived = F.lit(len(LADDER["symbols"]))
    for rung in reversed(range(len(LADDER["symbols"]))):
        flagged = F.lit(False)
        for name, limits in LADDER.items():
            flagged = flagged | (values[name] > limits[rung])
        survived = F.when(flagged, F.lit(rung)).otherwise(survived)
    return survived.cast("int")


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with ``n`` draws of probability ``p``, summed exactly."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    terms = np.concatenate(([0.0], np.cumsum(np.log((n - i + 1) / i) + math.log(p / (1 - p)))))
    top = terms.max()
    return float(min(1.0, math.exp(n * math.log1p(-p) + top + math.log(np.exp(terms - top).sum()))))


def certified_rungs(good: dict[int, int], limit: float, risk: float) -> int:
    """Rungs that may be used, given the number of good documents by rungs survived.

    Rungs are tested from the loosest on, each at the full ``risk``, and testing stops at the first that is
    not certified; in such a fixed order no further correction for the number of rungs is needed.
    """
    total, rungs = sum(good.values()), len(LADDER["symbols"])
    for rung in range(rungs):
        rejected = sum(n for survived, n in good.items() if survived <= rung)
        if not total or chance_of_at_most(rejected, total, limit) > risk:
            return rung
    return rungs


def quality_verdicts(docs: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                     risk: float = RISK) -> DataFrame:
    """Per row of ``docs(doc_id, text, lang)``: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words in repeated five-word
    windows.  Of the others, those stay that survive the rungs certified for their language on the
    documents that ``labels(doc_id, quality)`` marks 1: with probability ``1 - risk`` no language loses
    more than ``false_rejection`` of its good documents.  The risk is shared equally by the languages
    (Bonferroni).  A language with too few labels to certify a rung loses only what fails the base rules.

    A NULL text has no words and fails; a NULL language is a stratum of its own.  Labels that are NULL or
    contradict each other for an id are not used.  Repeated rows get equal verdicts.
    """
    rows = staged(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), _measured(F.col("text")).alias("m"))
                  .select("doc_id", "stratum", "m.*"), "measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("rungs", _rungs())

    good = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where(
        "low = 1 and high = 1").select("doc_id")
    counts = rows.where("not base_failed").join(good, "doc_id").groupBy("stratum", "rungs").count()
    strata = rows.select("stratum").distinct()
    share = risk / max(1, strata.count())

    def certify(group: pd.DataFrame) -> pd.DataFrame:
        used = certified_rungs(dict(zip(group["rungs"].tolist(), group["count"].tolist())), false_rejection, share)
        return pd.DataFrame({"stratum": group["stratum"].iloc[:1], "used_rungs": [used]})

    limits = staged(counts.groupBy("stratum").applyInPandas(certify, "stratum string, used_rungs int"), "limits")
    return rows.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rungs") >= F.coalesce("used_rungs", F.lit(0)))).alias("kept"), "rungs")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"))

"""Language identification that weighs a text's own evidence with what its source says about it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.html_text import article_text
from procura.llm.staging import staged

LANGUAGES = ("en", "de", "fr", "es")
_NO_LANGUAGE = b"0123456789!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"
BUCKETS = 4096  # hashed four-byte sequences; the model has one count per language and bucket
TEXT_WEIGHT = 200  # neighbouring sequences repeat each other, so a text counts as at most this many
DECLARED_RIGHT = 0.9  # how often a declared language or an address suffix is taken to be right
HOST_STRENGTH, SUFFIX_STRENGTH = 20.0, 100.0  # declarations that outweigh the level above
OTHER, MARGIN = 0.01, 0.8  # prior share of texts in no known language; how much worse than chance they fit one


def _counts(text: str | None) -> np.ndarray:
    """How often each bucket's four-byte sequences occur in a text, in lower case, without digits and signs."""
    data = (text or "").lower().encode().translate(None, _NO_LANGUAGE)
    if not data.strip():
        return np.zeros(BUCKETS, dtype=np.int64)
    codes = np.frombuffer(data.ljust(4), dtype=np.uint8).astype(np.uint32)
    grams = codes[:-3] | codes[1:-2] << np.uint32(8) | codes[2:-1] << np.uint32(16) | codes[3:] << np.uint32(24)
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def text_model(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Log-likelihood of every bucket under each language, from all ``docs(text, declared)`` that declare it.

    The last row is the likelihood of a text in some other language: less than chance by a margin, as a text
    in a known language may hold many unusual words.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for frame in frames:
            for text, declared in zip(frame["text"], frame["declared"]):
                sums[languages.index(declared)] += _counts(text)
        yield pd.DataFrame({"place": np.arange(sums.size), "n": sums.ravel()})

    # Staged, so that the texts reach the Python workers in small batches.
    totals = staged(docs.where(F.col("declared").isin(*languages)).select("text", "declared").mapInPandas(
        count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")), "sequences").toPandas()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[totals["place"]] = totals["n"]
    counts = counts.reshape(len(languages), BUCKETS) + 0.5
    return np.vstack((np.log(counts / counts.sum(axis=1, keepdims=True)), np.full(BUCKETS, -math.log(BUCKETS) - MARGIN)))


def host_priors(evidence: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Per ``host``: an array ``prior`` with each language's share of its declarations.

    The shares of ``evidence(host, suffix, declared)`` are smoothed towards those of the host's address
    suffix, and these towards the shares of all rows, so a host with few declarations follows its like.
    """
    def shares(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*[F.sum(f"n{i}") for i in range(len(languages))]).alias("n"))

    counts = evidence.groupBy("host", "suffix").agg(*[
        F.count(F.when(F.col("declared") == language, 1)).alias(f"n{i}") for i, language in enumerate(languages)])
    counts = staged(counts, "declared")
    row = shares(counts, []).first()
    totals = np.array([x or 0 for x in row[0]], dtype=float) + 1
    overall = F.array(*[F.lit(float(x)) for x in totals / totals.sum()])

    def smoothed(n: Column, above: Column, strength: float) -> Column:
        total = F.aggregate(n, F.lit(0).cast("long"), lambda a, x: a + x) + F.lit(strength)
        return F.zip_with(n, above, lambda x, p: (x + strength * p) / total)

    suffixes = shares(counts, ["suffix"]).select("suffix", smoothed(F.col("n"), overall, SUFFIX_STRENGTH).alias("above"))
    hosts = shares(counts.where("host is not null"), ["host", "suffix"])
    return staged(hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["suffix"])).select(
        "host", hosts["suffix"], smoothed(F.col("n"), F.col("above"), HOST_STRENGTH).alias("prior")), "priors")


def with_language(docs: DataFrame, declared: Column, host: Column, suffix: Column | None = None,
                  text_column: str = "text", languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``docs`` with a struct column ``detected``: ``language``, ``confidence`` and ``accepted``.

    The chance of each language is the product of how well the text fits it, its share on the row's host,
    and how well it agrees with the declared markup language and with the address suffix (both compared
    by their part before ``-`` or ``_``, in lower case; those naming no known language say nothing).
    ``accepted`` is false if the text is NULL or has no letters, or if "none of these" is likeliest; the
    language is then NULL.  All rows stay, repeated ones with equal results; a column ``detected`` is replaced.
    """
    suffix = F.lit(None).cast("string") if suffix is None else suffix

    def code(column: Column) -> Column:
        first = F.lower(F.regexp_extract(column, r"^\s*([A-Za-z]+)", 1))
        return F.when(first.isin(*languages), first)

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column] or [F.lit(0)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_column).alias("text"), code(declared).alias("declared"),
                       host.alias("host"), code(suffix).alias("suffix"))
    model = text_model(rows.select("text", "declared"), languages)
    priors = host_priors(rows.select("host", "suffix", "declared"), languages)
    size = len(languages)

    @F.pandas_udf("language string, confidence double, accepted boolean")
    def detect(texts: pd.Series, declared: pd.Series, suffixes: pd.Series, prior: pd.Series) -> pd.DataFrame:
        out = []
        for text, *said, shares in zip(texts, declared, suffixes, prior):
            counts = _counts(text)
            n = counts.sum()
            if not n:
                out.append((None, 0.0, False))
                continue
            score = model @ counts * (min(n, TEXT_WEIGHT) / n)
            score[:size] += np.log(shares if shares is not None else np.full(size, 1 / size)) + math.log(1 - OTHER)
            score[size] += math.log(OTHER)
            for name in said:
                if name is not None:
                    score += np.log(np.where(np.arange(size + 1) == languages.index(name), DECLARED_RIGHT,
                                             (1 - DECLARED_RIGHT) / size))
            chance = np.exp(score - score.max())
            best = int(chance.argmax())
            known = best < size
            out.append((languages[best] if known else None, float(chance[best] / chance.sum()), known))
        return pd.DataFrame(out, columns=["language", "confidence", "accepted"])

    joined = rows.join(priors.withColumnsRenamed({"host": "_host", "suffix": "_suffix"}), F.col("host").eqNullSafe(
        F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
    return joined.withColumn("detected", detect("text", "declared", "suffix", "prior")).select(
        *[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns if c != "detected"],
        "detected")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with its source as the host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_language(docs, F.col("lang"), F.col("source")).select("doc_id", "detected.*")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page's article, with its declared markup language, host and address suffix.

    The suffix is a language folder that starts the path, or else the last part of the host's name.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").withColumn("text", article_text(F.col("html")))
    first_tag = F.regexp_extract("html", r"(?i)<html\b[^>]*", 0)
    declared = F.regexp_extract(first_tag, r"""(?i)\blang=["']?([A-Za-z]+)""", 1)
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    path = F.regexp_extract("url", r"^[a-z]+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)
    suffix = F.when(path != "", path).otherwise(F.regexp_extract(host, r"\.([a-z]+)$", 1))
    return with_language(pages, declared, host, suffix).select("page_id", "url", "detected.*")

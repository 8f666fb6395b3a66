"""Mixing sources to target weights over the course of training.

A source's weight may change between the start and the end of training.  Its share of the mix is the
integral of its weight; the place of each document in training is found by inverting that integral at
the document's place among the words its source has to supply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.ranking import global_rank
from procura.functions.scan import spread_running_sums
from procura.llm.staging import staged

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order of their names, repeating
DRIFT = 0.5  # odd sources start at 1.5 times their weight and end at half of it, even ones the other way round
SHARE = 1.5  # words in the mix per word of the corpus
PASSES = 2.0  # most often that a source is repeated


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   passes: float = PASSES) -> DataFrame:
    """Per row of ``sizes(source, source_size)``: ``weight`` and ``target``, the words the mix takes from it.

    ``share`` times all words are split by weight.  A source's target stops at ``passes`` times its size;
    what is left over is split again among the others until none is above.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    ranked = staged(ranked.withColumn("weight", weight), "sources").withColumn("most", passes * F.col("source_size"))
    per_weight = 0.0
    while True:
        full = F.col("most") <= per_weight * F.col("weight")
        all_words, used, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        wanted = (share * all_words - (used or 0.0)) / open_weight
        if wanted <= per_weight * (1 + 1e-12):
            break
        per_weight = wanted
    return ranked.withColumn("target", F.least("most", per_weight * F.col("weight"))).drop("most")


def training_time(done: Column, drift: Column) -> Column:
    """When a source has supplied the share ``done`` of its words, as a part of training from 0 to 1.

    Its weight runs in a straight line from ``1 + drift`` to ``1 - drift`` times its mean, so by time t it
    has supplied ``(1 + drift) t - drift t^2``; this solves for t.
    """
    done = F.least(F.greatest(done, F.lit(0.0)), F.lit(1.0))
    return F.when(drift == 0, done).otherwise(
        ((1 + drift) - F.sqrt(F.greatest((1 + drift) * (1 + drift) - 4 * drift * done, F.lit(0.0)))) / (2 * drift))


def training_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 passes: float = PASSES, drift: float = DRIFT) -> DataFrame:
    """Per row of ``docs(doc_id, text, source)``: how many of its words the mix takes, and when.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` (words of its source, and wanted from
    it), ``taken``, ``positions`` (the time of each use, from 0 to 1) and ``content`` (a hash of the text).  A
    source supplies its documents in an order given by a hash of id and text, from the start again once all are
    used.  The document in which the target ends is taken up to that word, so each source gives its target
    exactly, rounded down.  ``taken`` is at most ``passes`` times the size, repeats counted.

    A NULL text has no words and is not used; rows without a source form one source, the last.  Rows that
    repeat an id are documents of their own, equal ones interchangeable.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
    rows = staged(rows.select("*", F.xxhash64("doc_id", "content").alias("turn")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes)
    named = [F.col("source").isNull().alias("_unnamed"), F.coalesce("source", F.lit("")).alias("_name")]
    placed = spread_running_sums(rows.select("*", *named), ["_unnamed", "_name"],
                                 [F.col("turn"), F.col("doc_id"), F.col("size")], {"end": F.col("size")})
    placed = placed.join(targets.select("*", *named).drop("source"), ["_unnamed", "_name"])

    goal, start = F.floor("target"), F.col("end") - F.col("size")
    full = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    part = F.least(F.greatest(goal - full * F.col("source_size") - start, F.lit(0)), F.col("size"))
    lean = F.when(F.col("place") % 2 == 1, F.lit(drift)).otherwise(F.lit(-drift))
    uses = F.when(F.col("size") == 0, 0).otherwise(full + F.when(part > 0, 1).otherwise(0)).cast("int")
    positions = F.transform(F.sequence(F.lit(1), F.greatest(uses, F.lit(1))), lambda use: training_time(
        (start + (use - 1) * F.col("source_size")) / goal, lean))
    return placed.select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (full * F.col("size") + part).cast("long").alias("taken"),
        F.when(uses > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"), "content")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents."""
    return training_mix(spark.read.parquet(f"{folder}/documents.parquet"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix uses them: each row as often as it is wanted, in the order of training.

    Documents stay whole: one is used once more if at least half of it is wanted in that pass.  Equal rows are
    used equally often.
    """
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    uses = training_mix(docs).dropDuplicates(["doc_id", "content"]).where(copies > 0).select(
        F.col("doc_id").alias("_id"), F.col("content").alias("_content"),
        F.slice("positions", F.lit(1), copies).alias("_positions"))
    used = docs.join(uses, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content")))
    return used.withColumn("_position", F.explode("_positions")).repartitionByRange(
        "_position", "doc_id").sortWithinPartitions("_position", "doc_id").select(*docs.columns)

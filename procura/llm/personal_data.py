"""Personal data in texts: fixed patterns for common identifiers, and contexts learned from them.

What the fixed patterns find are seeds.  A word that often stands before seeds of a kind becomes a
pattern; identifiers after a reliable pattern are taken for the same kind, and their other mentions
support further patterns in the next round.  Everything is done with column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.staging import staged

ROUNDS = 2
SUPPORT = 5  # different identifiers that a pattern must have stood before
CONFIDENCE = 0.5  # least share of a pattern's occurrences that stand before an identifier of its kind
_SPAN = "array<struct<kind:int,start:int,end:int>>"
_SEED = "array<struct<kind:int,start:int,end:int,value:string,context:string>>"
_MENTION = "array<struct<start:int,end:int,value:string,context:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """16 to 19 digits that pass the Luhn check."""
    reverse = F.reverse(_digits(value))
    length = F.length(reverse)

    def value_at(i: Column) -> Column:
        doubled = F.substring(reverse, i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), length), F.lit(0), lambda before, i: before + value_at(i))
    return length.between(16, 19) & (total % 10 == 0)


def _is_address(value: Column) -> Column:
    """Every part is at most 255."""
    def is_small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(number) <= 3) & (F.substring(number, 1, 3).cast("int") <= 255)

    return F.forall(F.split(value, r"\."), is_small)


# Name, pattern, characters without which a text cannot hold one, and a check of each match.  A pattern starts at
# the start of a run of its characters or where the last match ended, and never steps back in one: that finds the
# same matches as trying every character, in time in proportion to the text.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
     lambda value: F.lit(True)),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_address),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", lambda value: F.length(_digits(value)).between(8, 15)),
)
# Groups of digits joined by spaces, brackets, dots or hyphens, up to the first that ends in other punctuation; or
# else one word with a digit or an @.
_GROUPS = r"[+(]*+[0-9]++(?:[().-]++[0-9]++)*+\)?+"
_JOINED = r"\x20++(?:[.-]\x20++)?+" + _GROUPS
_IDENTIFIER = (rf"(?<!\S)(?:{_GROUPS}(?!\S)(?:{_JOINED}(?!\S))*+(?:{_JOINED}(?=[^\s\p{{L}}0-9@]++(?!\S)))?+"
               r"|[^\s0-9@]*+[0-9@]\S*+)")


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the number of characters, and the text, between it and the match before it."""
    return F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                               lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))),
                    lambda match: match["hit"].isNotNull())


def _seeds(text: Column, kind: int) -> Column:
    """Spans of one kind, in code points, with their text and the word before each."""
    _, pattern, needed, is_valid = KINDS[kind]

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["hit"])
        seed = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["hit"].alias("value"),
                        _context(state["last"], match["gap"]).alias("context"))
        return F.struct(end.alias("at"), match["hit"].alias("last"), F.when(
            is_valid(match["hit"]), F.concat(state["found"], F.array(seed))).otherwise(state["found"]).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(_SEED).alias("found"))
    return F.when(text.rlike(needed), F.aggregate(_matches(text, pattern), empty, step, lambda state: state["found"])
                  ).otherwise(F.array().cast(_SEED))


def _mentions(text: Column) -> Column:
    """What may be an identifier: runs of digit groups and words with a digit or an ``@``, with the word before each."""
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["hit"])
        value = F.regexp_extract(match["hit"], r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", 0)
        from_ = start + F.greatest(F.position(value, match["hit"]) - 1, F.lit(0))
        mention = F.struct(from_.alias("start"), (from_ + F.char_length(value)).alias("end"), value.alias("value"),
                           _context(state["last"], match["gap"]).alias("context"))
        return F.struct(end.alias("at"), match["hit"].alias("last"), F.concat(state["found"], F.array(mention)).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(_MENTION).alias("found"))
    return F.when(text.rlike("[0-9@]"), F.aggregate(
        _matches(text, _IDENTIFIER), empty, step, lambda state: state["found"])).otherwise(F.array().cast(_MENTION))


def _context(last: Column, gap: Column) -> Column:
    """The word on the same line before what follows ``last`` and ``gap``, opening brackets and quotes left out."""
    return _as_context(F.regexp_extract(F.right(F.concat(last, gap), F.lit(64)), r"(?<!\S)(\S++)[ \t]++[(<\[\"']*+\z", 1))


def _as_context(word: Column) -> Column:
    """Lower case, with 9 for every digit."""
    return F.lower(F.translate(word, "012345678", "999999999"))


def _discovered(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Spans ``(doc_id, content, kind, start, end)`` that learned contexts add to ``found(.., seeds, mentions)``."""
    fields = ["doc_id", "content", "m.start", "m.end", "m.value", "m.context"]
    seeds = found.select("doc_id", "content", F.explode("seeds").alias("m")).select(*fields, F.col("m.kind").alias("seed"))
    others = found.select("doc_id", "content", "seeds", F.explode("mentions").alias("m")).where(
        "not exists(seeds, s -> s.start < m.end and s.end > m.start)").select(*fields, F.lit(None).cast("int").alias("seed"))
    mentions = staged(seeds.union(others), "mentions")
    contexts = mentions.where("context <> ''").groupBy("context").count().where(F.col("count") >= SUPPORT)
    contexts = staged(contexts.select("context"), "contexts")
    words = docs.select(F.explode(F.split(_as_context(F.col("text")), r"\s+")).alias("context"))
    occurrences = staged(words.join(contexts, "context").groupBy("context").agg(F.count("*").alias("occurrences")), "words")

    # An identifier has at least six letters and digits, four of them digits, or an @.
    identifier = (F.length(_digits(F.col("value"))) >= 4) & (
        F.length(F.regexp_replace("value", "[^A-Za-z0-9]", "")) >= 6) | F.col("value").contains("@")
    open_mentions = mentions.where(F.col("seed").isNull() & identifier)
    learned = mentions.select("value", F.col("seed").alias("kind")).limit(0)
    for _ in range(ROUNDS):
        known = mentions.join(learned, "value", "left").select(
            "context", "value", F.coalesce("seed", "kind").alias("kind")).where("kind is not null")
        patterns = known.groupBy("context", "kind").agg(
            F.count("*").alias("n"), F.countDistinct("value").alias("values")).where(F.col("values") >= SUPPORT).join(
            occurrences, "context").where(F.col("n") >= CONFIDENCE * F.col("occurrences"))
        learned = staged(open_mentions.join(patterns.select("context", "kind", (F.col("n") / F.col("occurrences")).alias(
            "confidence")), "context").groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best")).select(
            "value", "best.kind"), "identifiers")
    return open_mentions.join(learned, "value").select("doc_id", "content", "kind", "start", "end").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``content`` (a hash of the text), ``base`` and ``spans``.

    ``base`` holds the spans of the fixed patterns, ``spans`` these and what learned contexts add: structs of
    ``kind`` (place in ``KINDS``), ``start`` and ``end`` in code points, end exclusive, by kind and start.
    Matches of one kind never overlap, those of different kinds may.  A NULL or empty text has no spans; equal
    rows get equal spans.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    found = staged(docs.select("doc_id", F.xxhash64("text").alias("content"), F.concat(
        *[_seeds(text, kind) for kind in range(len(KINDS))]).alias("seeds"), _mentions(text).alias("mentions")), "found")
    added = _discovered(docs, found).groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    added = added.withColumnsRenamed({"doc_id": "_id", "content": "_content"})
    base = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "content", base.alias("base")).join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left").select(
        "doc_id", "content", "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(_SPAN)))).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in its text replaced by its kind in brackets, as ``[EMAIL]``.

    ``n_chars`` is counted anew if there is such a column; all other columns and all rows stay.
    """
    spans = personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "content"]).select(
        F.col("doc_id").alias("_id"), F.col("content").alias("_content"), F.array_sort(F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
    names = F.array(*[F.lit(f"[{name.upper()}]") for name, *_ in KINDS])

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))).otherwise(F.struct(
                span["end"].alias("at"), F.concat(state["out"], before, F.get(names, span["kind"])).alias("out")))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(
        state["out"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text"))))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content")), "left")
    joined = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def _count(spans: str, kind: int) -> Column:
    # A second parameter of the lambda would be given the place of the span.
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts per kind and a digest of what the fixed patterns find, and all spans."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [_count("base", kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))

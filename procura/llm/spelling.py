"""Spelling variants: words one edit apart, found by way of a reduced alphabet.

Every letter is replaced by one of a few symbols.  Words one edit apart have reduced words that are equal or one edit
apart, and a reduced word has few neighbours, so all of them can be listed and looked up among the reduced words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.staging import staged

LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]))
SYMBOLS = 8


def letter_runs(text: Column) -> Column:
    """All longest runs of A-Z, a-z and U+00C0 to U+00FF in a text."""
    return F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z in lower case."""
    upper = LETTERS[:26]
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, upper, upper.lower()))


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each ``word`` (run of letters, A-Z in lower case) occurs in all texts: ``n``."""
    runs = docs.select(F.explode(letter_runs(F.col(text_column))).alias("run"))
    return runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count("*").alias("n"))


def _neighbourhood(reduced: Column) -> Column:
    """All reduced words that one replaced or deleted symbol, or none, makes of ``reduced``.

    Those with a symbol more are left out: the longer word of such a pair has the shorter one in its own.
    """
    def edited(i: Column, middle: Column) -> Column:
        return F.concat(F.left(reduced, i - 1), middle, F.substring(reduced, i + 1, F.length(reduced)))

    places, symbols = F.sequence(F.lit(1), F.length(reduced)), F.array(*[F.lit(str(s)) for s in range(SYMBOLS)])
    replaced = F.flatten(F.transform(places, lambda i: F.transform(symbols, lambda s: edited(i, s))))
    return F.array_distinct(F.concat(replaced, F.transform(places, lambda i: edited(i, F.lit("")))))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words(word, n)`` that one inserted, deleted or replaced code point sets apart, both ways round.

    Columns ``word``, ``n``, ``other`` and ``other_n``.  ``word`` must be unique.
    """
    # A letter's symbol is the remainder of its code point, which spreads the frequent letters well.
    reduced = F.translate("word", LETTERS, "".join(str(ord(letter) % SYMBOLS) for letter in LETTERS))
    coded = staged(words.select("word", "n", reduced.alias("reduced"), F.xxhash64(reduced).alias("code")), "reduced")
    # A short word has dozens of neighbours: the words are dealt to as many tasks as these need.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = coded.select("reduced", "code").distinct().repartition(tasks, "code").select(
        "code", F.explode(_neighbourhood(F.col("reduced"))).alias("key")).select("code", F.xxhash64("key").alias("key"))
    others = coded.select(F.col("code").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Every candidate is confirmed inside the join, so that only true pairs leave it.
    once = (F.char_length("word") > F.char_length("other")) | (F.col("word") < F.col("other"))
    # Joins by sorting: a table that is small when compressed, or before its neighbourhoods are listed, can be far too
    # large to broadcast.
    pairs = keys.hint("merge").join(others, "key").drop("key").withColumnRenamed("code", "from").join(
        coded.hint("merge"), (F.col("from") == F.col("code")) & once & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("p")).select("p.*")


def roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` with ``root``, the last word reached from ``word`` over forms, which must hold no cycle."""
    reached = staged(forms.select("word", "form", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further.hint("merge"), "root", "left_semi").isEmpty():
            return reached
        reached = staged(reached.join(further.hint("merge"), "root", "left").select(
            "word", "form", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Words of all texts with the more frequent word that each is a variant of.

    Words are runs of letters with A-Z in lower case, of at least ``least_length`` letters and ``least_count``
    occurrences ``n``.  ``n_near`` counts the words one edit away.  ``form`` is the most frequent of these (the first
    in code-point order among equals) if it occurs at least ``ratio`` times as often, and ``form_n`` its count; both
    are NULL otherwise.  ``root`` is where following forms ends, the word itself without a form.

    NULL and empty texts have no words, and an empty table gives no rows.  Repeated rows count every time.  Other
    columns are ignored.
    """
    counted = word_counts(docs, text_column).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    words = staged(counted, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    judged = words.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.order"))
    judged = staged(judged.withColumn("is_variant", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_variant"), F.col("best.other")).alias("form"),
        F.when(F.col("is_variant"), F.col("form_n")).alias("form_n")), "forms")
    found = roots(judged.where("form is not null")).select("word", "root")
    return judged.join(found.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Chat transcripts in one canonical form, with speakers recovered by a hidden Markov model.

Speakers take turns in a known rhythm, and most name themselves by a marker: a role given with the
turn, or a label at the start of a line.  The model weighs markers, the look of the text and the
rhythm, and the most probable sequence of speakers (Viterbi) fills in missing or odd markers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.scan import spread_running_sums
from procura.llm.staging import staged

ROLES = ("system", "user", "assistant")
NAMES = {"system": 0, "developer": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
         "assistant": 2, "ai": 2, "bot": 2, "model": 2, "agent": 2, "answer": 2, "a": 2}
# A label at the start of a line: "User:", "### Assistant:", "<|system|>" or "[Human]".
_LABEL = re.compile(r"^[ \t]*(?:#{1,4}[ \t]*|\*\*)?(?:<\|(?:im_start\|>)?|\[)?(" + "|".join(NAMES) +
                    r")(?:\*\*)?(?:\|>|\]|[ \t]*:)(?:\*\*)?[ \t]*", re.I | re.M)
# Chances: of the first speaker, of the next speaker after each, and that a marker tells the truth.
FIRST = np.log([0.2, 0.75, 0.05])
NEXT = np.log([[0.02, 0.93, 0.05], [0.01, 0.07, 0.92], [0.01, 0.93, 0.06]])
MARKER_RIGHT = 0.97
NOT_GIVEN = -2**63  # stands for a missing id or turn
STEPS = 4096  # parts of a conversation decoded together


def spoken_parts(role: str | None, text: str | None) -> list[tuple[int, str]]:
    """A turn's parts, cut at speaker labels: the marked role (-1 if none) and the text of each.

    In a turn that names its speaker, a label is taken for one only if the text starts with a label and the speaker
    is among those named, or several are.  Else it is text, as in a list of answers or a note on a call.
    """
    text, marked = text or "", NAMES.get((role or "").strip().lower(), -1)
    parts, at = [], 0
    labels = list(_LABEL.finditer(text))
    if marked >= 0 and labels:
        named = [NAMES[label[1].lower()] for label in labels]
        if text[:labels[0].start()].strip() or len({marked, *named}) == 2 and marked not in named:
            labels = []
        else:
            labels = [label for i, label in enumerate(labels) if i == 0 or named[i] != named[i - 1]]
    for label in labels:
        if text[at:label.start()].strip():
            parts.append((marked, text[at:label.start()].strip()))
        marked, at = NAMES[label[1].lower()], label.end()
    return parts + [(marked, text[at:].strip())] if text[at:].strip() or not parts else parts


def evidence(marked: int, text: str) -> np.ndarray:
    """Log-chance of a part under each role, from its marker and its look."""
    score = np.zeros(3)
    if marked >= 0:
        score += np.log((1 - MARKER_RIGHT) / 2)
        score[marked] = np.log(MARKER_RIGHT)
    score += np.log([0.05, 0.5, 0.1] if text.endswith("?") else [0.95, 0.5, 0.9])
    score += np.log([0.1, 0.1, 0.4] if "\n" in text or len(text) > 600 else [0.9, 0.9, 0.6])
    return score


def passages(scores: np.ndarray) -> np.ndarray:
    """Best score of a run of parts for every role before it (3: none) and every role at its end."""
    best = np.vstack((NEXT, FIRST)) + scores[0]
    for row in scores[1:]:
        best = (best[:, :, None] + NEXT[None]).max(axis=1) + row
    return best


def decoded(scores: np.ndarray, before: int, end: int) -> list[int]:
    """Most probable roles of a run of parts, given the role before it (3: none) and at its end."""
    best = (FIRST if before == 3 else NEXT[before]) + scores[0]
    back = np.zeros((len(scores), 3), dtype=np.int8)
    for i, row in enumerate(scores[1:], 1):
        steps = best[:, None] + NEXT
        back[i] = steps.argmax(axis=0)
        best = steps.max(axis=0) + row
    path = [end]
    for i in range(len(scores) - 1, 0, -1):
        path.append(int(back[i, path[-1]]))
    return path[::-1]


def _by_run(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each run of rows with equal keys, whole, from sorted batches."""
    held: list[pd.DataFrame] = []
    open_key = None
    for frame in frames:
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(frame)]):
            key = tuple(values[start])
            if held and key != open_key:
                yield held[0] if len(held) == 1 else pd.concat(held)
                held = []
            open_key = key
            held.append(frame.iloc[start:end])
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held)


def _batched(frames: Iterator[pd.DataFrame], rows: int = 5000) -> Iterator[pd.DataFrame]:
    """The same rows in fewer frames."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def canonical_turns(conversations: DataFrame) -> DataFrame:
    """Every part of every turn of ``conversations(conv_id, turn, role, text)`` with its recovered speaker.

    Returns ``conv_id``, ``turn``, ``part`` (from 0; a turn holds several if labels within its text name other
    speakers), ``role`` and ``rendered``: ``<|role|>``, the text without its label, and ``<|end|>``, on lines of
    their own.  Long conversations are decoded in stretches of ``STEPS`` parts: the best score of each stretch
    for every role at its borders is found first, which fixes the borders, so the roles are those of one pass.

    A NULL or empty text is a part without words.  Rows without a ``conv_id`` are one conversation, those
    without a ``turn`` come first in theirs; of equal turns the order is that of role and a hash of the text.  Repeated rows
    stay.  Other columns are ignored.
    """
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(conv, turn, i, role or "", whole_hash, text, *evidence(marked, text).tolist())
                    for conv, turn, role, whole, whole_hash in frame.itertuples(index=False)
                    for i, (marked, text) in enumerate(spoken_parts(role, whole))]
            out = pd.DataFrame(rows, columns=["conv_id", "turn", "part", "said", "whole", "text", "s0", "s1", "s2"])
            yield out

    parts = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").select(
        F.coalesce("conv_id", F.lit(NOT_GIVEN)).alias("conv_id"), F.coalesce("turn", F.lit(NOT_GIVEN)).alias("turn"), "role", "text",
        F.xxhash64("text").alias("whole"))
    parts = staged(parts.mapInPandas(split, "conv_id long, turn long, part int, said string, whole long, text string, "
                                            "s0 double, s1 double, s2 double"), "parts")
    order = [F.col(name) for name in ("turn", "said", "whole", "part")]
    placed = staged(spread_running_sums(parts, ["conv_id"], order, {"place": F.lit(1)}).withColumn(
        "stretch", F.floor((F.col("place") - 1) / STEPS)), "placed")
    keys = ["conv_id", "stretch"]
    sorted_parts = placed.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, "place")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _by_run(frames, keys):
            best = passages(run[["s0", "s1", "s2"]].to_numpy())
            yield pd.DataFrame({"conv_id": run["conv_id"].iloc[:1], "stretch": run["stretch"].iloc[:1], "best": [best.ravel()]})

    def join_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _by_run(frames, ["conv_id"]):
            tables = [best.reshape(4, 3) for best in run["best"]]
            total, back = tables[0][3], []
            for table in tables[1:]:
                steps = total[:, None] + table[:3]
                back.append(steps.argmax(axis=0))
                total = steps.max(axis=0)
            ends = [int(total.argmax())]
            for step in reversed(back):
                ends.append(int(step[ends[-1]]))
            ends.reverse()
            yield pd.DataFrame({"conv_id": run["conv_id"], "stretch": run["stretch"], "before": [3, *ends[:-1]], "end": ends})

    borders = sorted_parts.select(*keys, "place", "s0", "s1", "s2").mapInPandas(
        lambda frames: _batched(score(frames)), "conv_id long, stretch long, best array<double>")
    borders = borders.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "stretch").mapInPandas(
        lambda frames: _batched(join_up(frames)), "conv_id long, stretch long, before int, end int")

    def speak(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _by_run(frames, keys):
            roles = decoded(run[["s0", "s1", "s2"]].to_numpy(), int(run["before"].iloc[0]), int(run["end"].iloc[0]))
            yield run[["conv_id", "turn", "part", "text"]].assign(role=[ROLES[r] for r in roles])

    spoken = placed.join(staged(borders, "borders"), keys).repartition(F.xxhash64(*keys)).sortWithinPartitions(
        *keys, "place").mapInPandas(lambda frames: _batched(speak(frames)), "conv_id long, turn long, part int, text string, role string")
    given = [F.when(F.col(name) != NOT_GIVEN, F.col(name)).alias(name) for name in ("conv_id", "turn")]
    return spoken.select(*given, "part", "role", F.concat(
        F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")).alias("rendered"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations in canonical form."""
    return canonical_turns(spark.read.parquet(f"{folder}/conversations.parquet"))

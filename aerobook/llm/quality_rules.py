"""Quality rules whose cutoffs come from labelled documents with a guaranteed error.

A document is described by a few signals (share of symbols, of capitals, of
repeated words and lines, and so on). A rule rejects a document when a signal
exceeds its cutoff. Cutoffs are not set by hand: a quarter of the documents
labelled good propose them, from the quantiles of each signal per stratum, and
the others test them. A proposal is accepted only if an exact binomial test
shows that all its rules together reject less than ``max_rejected`` of good
documents. A stratum's proposals are nested and tested from the mildest to the
strictest until one fails, so only the strata share the error ``error``: with
probability ``1 - error`` the limit holds for all of them at once.

Strata with too few labels for a proof of their own are tested together, with
the next larger ones where they need more labels. The limit then holds for
that group as a whole. In each of them a cutoff is at least as mild as its own
good documents propose, so a language that looks different is not judged by
the others. Only a stratum without any proposing document keeps all, since
nothing is known about it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from aerobook.llm.storage import stored
from aerobook.llm.texts import covered, map_texts, window_classes

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: More strata than this are refused, since every task gets the table of cutoffs.
MAX_STRATA = 10_000
#: How far beyond the 99th percentile of good documents a cutoff lies, in distances from their median to that
#: percentile: from the mildest proposal to the strictest.
MARGINS = (8.0, 4.0, 2.0, 1.0)
#: Added to each cutoff, so that a signal that hardly varies rejects nothing by chance.
SLACK = 0.01

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SIGNALS = ("symbols", "capitals", "marks", "repeats", "dup_lines", "sameness", "word_length")

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: White space and the bytes that continue a UTF-8 character: what is left counts the characters of words.
NOT_A_CHARACTER = bytes([32, *range(9, 14), *range(0x80, 0xC0)])


def _held(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def text_signals(text: bytes) -> tuple:
    """The counts and signals of one text; an empty text has zeros."""
    words = text.split()
    n = len(words)
    chars = len(text.translate(None, NOT_A_CHARACTER))
    symbols = _held(text, SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=n)
    repeated = 0
    if len(seen) < n and n > WINDOW:
        classes = window_classes(ids, WINDOW)
        starts = np.flatnonzero(np.bincount(classes)[classes] > 1)
        if len(starts):
            repeated = int(covered(starts, WINDOW, n).sum())
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    return (
        n,
        chars,
        symbols,
        dup_lines,
        repeated,
        symbols * per_char,
        _held(text, CAPITALS) * per_char,
        _held(text, MARKS) * per_char,
        repeated * per_word,
        dup_lines / max(len(lines), 1),
        float(np.bincount(ids).max()) * per_word if n else 0.0,
        chars * per_word,
    )


def signals(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` with the columns ``keep``, ``made`` with the counts and signals of the whole text."""
    fields = [StructField(c, LongType(), False) for c in COUNTS] + [StructField(c, DoubleType(), False) for c in SIGNALS]
    return map_texts(docs, text, keep, fields, lambda: lambda texts: tuple(zip(*map(text_signals, texts), strict=True)))


def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """The probability of at most ``successes`` in ``trials``."""
    if successes >= trials:
        return 1.0
    log = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(chance) + (trials - k) * math.log1p(-chance)
        for k in range(successes + 1)
    ]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


@dataclass(frozen=True)
class Cutoffs:
    """Largest accepted value of each signal by stratum; a stratum that is not listed rejects nothing."""

    by_stratum: dict = field(default_factory=dict)

    def rejects(self, stratum, made):
        """A column that is true where a rule rejects the document."""
        if not self.by_stratum:
            return F.lit(False)
        limits = F.create_map(
            *[x for k, v in self.by_stratum.items() for x in (F.lit(k), F.array(*[F.lit(float(t)) for t in v]))]
        )[stratum]
        over = [made[s] > limits[i] for i, s in enumerate(SIGNALS)]
        result = over[0]
        for x in over[1:]:
            result = result | x
        return F.coalesce(result, F.lit(False))


def tested_strata(sizes: dict[str, int], max_rejected: float, error: float) -> tuple[list[str], list[str], float]:
    """Strata that are tested alone, those that are tested together, and the error that each test may have.

    ``sizes`` has the number of good documents that test each stratum. Small
    strata do not make the proof harder for the others: all of them count as one.
    """
    ordered = sorted(sizes, key=lambda s: (-sizes[s], s))
    alone = [s for _, s in takewhile(lambda x: binomial_tail(0, sizes[x[1]], max_rejected) <= error / (x[0] + 2), enumerate(ordered))]
    together = ordered[len(alone):]
    each = error / max(len(alone) + bool(together), 1)
    if together:
        held = sum(sizes[s] for s in together)
        for s in reversed(alone):
            if binomial_tail(0, held, max_rejected) <= each:
                break
            together.append(s)
            held += sizes[s]
    return alone, together, each


def fit_cutoffs(
    labelled: DataFrame, max_rejected: float = 0.02, error: float = 0.05, margins: tuple[float, ...] = MARGINS
) -> Cutoffs:
    """Cutoffs from ``labelled``: columns ``id``, ``stratum`` (string), ``good`` (boolean) and ``made``.

    Quantiles and counts cover all labelled rows. Only rows with a good label
    matter: the guarantee is about them. ``margins`` go from the mildest to the strictest.
    """
    proposes = F.crc32(F.col("id").cast("string")) % 4 == 0
    good = labelled.where(F.col("good")).select(F.coalesce("stratum", F.lit("")).alias("stratum"), "made", proposes.alias("proposes"))
    # Exact percentiles do not depend on the partitioning; rounding leaves them few distinct values to hold.
    typical = [F.percentile(F.when(F.col("proposes"), F.round(F.col("made")[s], 4)), [0.5, 0.99]).alias(s) for s in SIGNALS]
    found = good.groupBy("stratum").agg(F.count_if(~F.col("proposes")).alias("n"), *typical).limit(MAX_STRATA + 1).collect()
    if len(found) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata; choose a coarser column")
    found = [r for r in found if r[SIGNALS[0]] is not None]
    if not found:
        return Cutoffs()

    def proposed(row) -> list[list[float]]:
        return [[row[s][1] + margin * (row[s][1] - row[s][0]) + SLACK for s in SIGNALS] for margin in margins]

    sizes = {r.stratum: r.n for r in found}
    alone, together, each = tested_strata(sizes, max_rejected, error)
    own = {r.stratum: proposed(r) for r in found}
    shared = {}
    if together:
        common = proposed(good.where(F.col("stratum").isin(together)).agg(*typical).first())
        shared = {s: [list(map(max, *both)) for both in zip(own[s], common, strict=True)] for s in together}
    own = {s: own[s] for s in alone}
    rejected = [
        F.count_if(Cutoffs({s: steps[k] for s, steps in table.items()}).rejects(F.col("stratum"), F.col("made"))).alias(f"{name}{k}")
        for name, table in (("own", own), ("shared", shared)) for k in range(len(margins))
    ]
    tested = {r.stratum: r for r in good.where(~F.col("proposes")).groupBy("stratum").agg(*rejected).collect()}
    chosen = {}
    for name, table, group in [("shared", shared, together), *[("own", own, [s]) for s in alone]]:
        n = sum(sizes[s] for s in group)
        counts = [sum(tested[s][f"{name}{k}"] for s in group if s in tested) for k in range(len(margins))]
        passed = list(takewhile(lambda k: binomial_tail(counts[k], n, max_rejected) <= each, range(len(margins))))
        if passed:
            # Strata that only lend their labels to the group have an own test.
            chosen |= {s: table[s][passed[-1]] for s in group if name == "own" or s not in own}
    return Cutoffs(chosen)


def base_failed(made):
    """Too short, or too many words in passages that the text repeats."""
    return (made["n_words"] < MIN_WORDS) | (100 * made["n_repeat_words"] > MAX_REPEATED_PERCENT * made["n_words"])


def judge(
    docs: DataFrame,
    labels: DataFrame,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    storage=None,
) -> DataFrame:
    """``row`` (the columns ``keep``), ``made`` (counts and signals), ``base_failed`` and ``kept`` for every document.

    ``labels`` has ``id`` and ``quality`` (1 good, 0 bad); a document labelled
    more than once counts as good only if all its labels do, and null labels
    are ignored. Null texts count as empty and fail. Null strata form a
    stratum of their own. Repeated rows are judged alike. ``storage`` stores
    all columns with the signals, so that these are computed once; without it
    only the signals are stored, and computed again for the result, which suits wide rows.
    """
    columns = list(dict.fromkeys([*keep, id, stratum]))
    described = signals(docs, columns, text)
    if storage:
        narrow = described = storage(described)
    else:
        narrow = stored(signals(docs, [id, stratum], text), "signals")
    marks = labels.where("quality is not null").groupBy(F.col(id).alias("id")).agg((F.min("quality") > 0).alias("good"))
    passes = narrow.where(~base_failed(F.col("made")))
    labelled = passes.select(
        F.col("row")[id].alias("id"), F.col("row")[stratum].cast("string").alias("stratum"), "made"
    ).join(marks, "id")
    cutoffs = fit_cutoffs(labelled)
    failed = base_failed(F.col("made"))
    rejected = cutoffs.rejects(F.coalesce(F.col("row")[stratum].cast("string"), F.lit("")), F.col("made"))
    return described.select(
        F.struct(*[F.col("row")[c].alias(c) for c in keep]).alias("row"),
        "made",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    return judge(docs, labels, docs.columns, **options).where("kept").select("row.*")

"""Finding licences in texts with ordered signature rules, in Spark's own functions only.

A text is first checked for a few short strings, one of which every match
contains; most texts end there. In the others each rule's keyword decides whether its pattern
runs. Detections can overlap ("mit license" within "released under the mit
license"), so one that lies within another of the same or a higher tier is
suppressed: the more specific finding speaks for the place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.llm.license_signatures import SIGNATURES

#: Letters, digits and everything beyond ASCII make words; this is what stands between them, once A-Z are folded.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Names whose places are reported whatever covers them.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Strings that stand for many keywords in the first check.
COMMON = ("licen", "gpl", "gnu", "copyright", "public domain", "apache", "bsd", "creative", "cc by", "cc0", "spdx")
#: How sure a detection of each tier is.
CONFIDENCE = (1.0, 0.9, 0.7, 0.3)
DETECTION = "struct<label: string, phrase: boolean, tier: int, first: int, end: int>"


@dataclass(frozen=True)
class Rule:
    tier: int
    label: str
    keyword: str
    pattern: str
    phrase: bool = False


def rules(signatures: str = SIGNATURES, phrases: dict[str, str] | None = None) -> list[Rule]:
    """The rules in order, the plain phrases last among the names."""
    lines = [[part.strip() for part in line.split("|", 3)] for line in signatures.strip().splitlines()]
    found = [Rule(int(tier), label, keyword, pattern) for tier, label, keyword, pattern in lines]
    found += [Rule(3, label, phrase, phrase, True) for phrase, label in (PHRASES if phrases is None else phrases).items()]
    return sorted(found, key=lambda r: r.tier)


def gate(all_rules: list[Rule]) -> list[str]:
    """Strings of which every rule's keyword contains one."""
    return sorted({next((c for c in COMMON if c in r.keyword), r.keyword) for r in all_rules})


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """All matches of a rule, as detections with their first word and the word after the last."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    pairs = F.arrays_zip(
        F.transform(F.split(words, pattern, -1), _spaces).alias("before"),
        F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), _spaces).alias("within"),
    )
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{DETECTION}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["before"]
        end = first + pair["within"] + 1
        found = F.struct(
            rule["label"].alias("label"), rule["phrase"].alias("phrase"), rule["tier"].alias("tier"), first.alias("first"), end.alias("end")
        )
        return F.struct(
            (end - 1).alias("at"),
            F.when(pair["within"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(found))).alias("found"),
        )

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _surviving(found: Column) -> Column:
    """Detections that do not lie within another of the same or a higher tier."""
    order = F.array_sort(
        F.transform(found, lambda d: F.struct(d["first"].alias("first"), (-d["end"]).alias("back"), d["tier"].alias("tier"), d.alias("found")))
    )
    start = F.struct(F.array(*[F.lit(-1)] * len(CONFIDENCE)).alias("ends"), F.array().cast(f"array<{DETECTION}>").alias("kept"))

    def step(state: Column, item: Column) -> Column:
        d = item["found"]
        within = F.exists(F.slice(state["ends"], 1, d["tier"]), lambda end: end >= d["end"])
        ends = F.transform(state["ends"], lambda end, i: F.when(i + 1 == d["tier"], F.greatest(end, d["end"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(within, state["kept"]).otherwise(F.concat(state["kept"], F.array(d))).alias("kept"))

    return F.aggregate(order, start, step, lambda state: state["kept"])


def scan(docs: DataFrame, keep: list[str], text: str = "text", all_rules: list[Rule] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``), ``n_words``, ``found`` and ``licenses`` for every document.

    ``found`` has every detection: label, whether it is one of the plain
    phrases, tier, first word and the word after the last, from 0. ``licenses``
    has those that no better one covers. Null and empty texts have no words
    and empty lists. Repeated rows are scanned alike.
    """
    all_rules = rules() if all_rules is None else all_rules
    table = F.array(*[
        F.struct(*[F.lit(getattr(r, c)).alias(c) for c in ("tier", "label", "keyword", "pattern", "phrase")]) for r in all_rules
    ])
    whole = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(whole, BETWEEN, " ")), F.lit(" "))
    none = F.array().cast(f"array<{DETECTION}>")
    possible = reduce(Column.__or__, [F.contains(F.col("words"), F.lit(g)) for g in gate(all_rules)])
    # Each step reads the one before twice or more, which keeps Spark from computing it anew for every rule.
    return (
        docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), words.alias("words"))
        .select(
            "row",
            F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
            F.when(possible, F.col("words")).alias("words"),
        )
        .select(
            "row", "n_words", "words",
            F.when(F.col("words").isNotNull(), F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))).alias("rules"),
        )
        .select(
            "row", "n_words",
            F.when(
                F.col("words").isNotNull() & (F.size("rules") > 0),
                F.flatten(F.transform("rules", lambda r: _places(F.col("words"), r))),
            ).otherwise(none).alias("found"),
        )
        .select("row", "n_words", "found", F.when(F.size("found") > 0, _surviving(F.col("found"))).otherwise(none).alias("licenses"))
    )


def confidence(licenses: Column) -> Column:
    """How sure the best finding is, from 0 (none) to 1."""
    best = F.array_min(F.transform(licenses, lambda d: d["tier"]))
    return F.coalesce(F.get(F.array(*map(F.lit, CONFIDENCE)), best - 1), F.lit(0.0))

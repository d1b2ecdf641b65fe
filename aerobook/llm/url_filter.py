"""Allowing and blocking web pages by their URL.

Rules of an operator come first. Where none fits, gradient-boosted trees judge
the URL's form: its length and depth, its share of digits, its entropy, its
number of parameters, and how often labelled URLs under the same host suffix
are blocked. The trees are trained from labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs that the trees are trained from at most; which ones follows from a hash of the URL.
MAX_LABELLED = 50_000
#: Labelled URLs that a suffix needs before its own share outweighs the overall one.
PRIOR = 20.0
FEATURES = ("length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "top_share", "domain_share")


@dataclass(frozen=True)
class Rule:
    """``site`` is a host suffix with the beginning of a path, such as ``example.net/en/``."""

    site: str
    verdict: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path the URL's begins with; else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.site), r.site))
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict")))
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<site: string, verdict: string>"))


def _form(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the trees see of a URL, apart from its suffixes' shares."""
    whole = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(whole), F.lit(1))
    query = F.regexp_extract(whole, r"\?([^#]*)", 1)

    def surprise(character: Column) -> Column:
        share = (F.length(whole) - F.length(F.replace(whole, character, F.lit("")))) / size
        return -share * F.log2(share)

    characters = F.array_distinct(F.filter(F.split(whole, ""), lambda c: c != ""))
    return {
        "length": F.length(whole),
        "host_length": F.length(host),
        "labels": F.size(F.split(host, r"\.")),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digits": F.length(F.regexp_replace(whole, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.transform(characters, surprise), F.lit(0.0), lambda a, b: a + b),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


def _suffix(host: Column, labels: int) -> Column:
    """The host's last ``labels`` labels."""
    return F.substring_index(host, ".", -labels)


@dataclass(frozen=True)
class UrlModel:
    """Trained trees with the share of blocked URLs under each host suffix (``suffix``, ``share``)."""

    trees: GBTClassificationModel | None
    shares: DataFrame | None
    overall: float

    def features(self, pages: DataFrame, keep: list[str], url: str, host: str, path: str) -> DataFrame:
        """The columns ``keep`` and the features; a suffix without labelled URLs has the overall share."""
        made = _form(F.col(url), F.col(host), F.col(path))
        suffixes = {"top_share": 1, "domain_share": 2}
        wide = pages.select(
            *keep,
            *[column.cast("double").alias(f"feature_{f}") for f, column in made.items()],
            *[_suffix(F.col(host), labels).alias(f"suffix_{f}") for f, labels in suffixes.items()],
        )
        for f in suffixes:
            shares = self.shares.select(F.col("suffix").alias(f"suffix_{f}"), F.col("share").alias(f"feature_{f}"))
            wide = wide.join(shares, f"suffix_{f}", "left").withColumn(f"feature_{f}", F.coalesce(f"feature_{f}", F.lit(self.overall)))
        return wide.select(*keep, *[f"feature_{f}" for f in FEATURES])

    def score(self, pages: DataFrame, url: str, host: str, path: str) -> DataFrame:
        """``pages`` with ``blocked_chance``; the overall share where no trees could be trained."""
        if self.trees is None:
            return pages.withColumn("blocked_chance", F.lit(self.overall))
        columns = pages.columns
        scored = self.trees.transform(_assembler().transform(self.features(pages, columns, url, host, path)))
        return scored.select(*columns, vector_to_array("probability")[1].alias("blocked_chance"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"feature_{f}" for f in FEATURES], outputCol="features")


def train(labelled: DataFrame, seed: int = 7) -> UrlModel:
    """Trees from ``labelled``: ``url``, ``host``, ``path`` and ``blocked`` (boolean).

    The suffix statistics cover all labelled URLs; the trees are fitted to at
    most ``MAX_LABELLED`` of them. With one kind of label only, or none, there
    is nothing to learn and the overall share (one half without labels) decides.
    """
    marks = labelled.where("blocked is not null").select("url", "host", "path", F.col("blocked").cast("double").alias("label"))
    n, overall = marks.agg(F.count("label"), F.avg("label")).first()
    if not n or overall in (0.0, 1.0):
        return UrlModel(None, None, 0.5 if overall is None else overall)
    suffixes = F.explode(F.array_distinct(F.array(*[_suffix(F.col("host"), k) for k in (1, 2)]))).alias("suffix")
    share = F.round((F.sum("label") + PRIOR * overall) / (F.count("label") + PRIOR), 4)
    # Stored, so that their size is known when they are joined to the pages.
    shares = stored(marks.select(suffixes, "label").groupBy("suffix").agg(share.alias("share")), "url-shares")
    model = UrlModel(None, shares, overall)
    sample = marks.orderBy(F.xxhash64("url"), "url").limit(MAX_LABELLED)
    # Sorted again after the joins, since the trees' split points depend on the order of rows.
    rows = model.features(sample, ["label", "url"], "url", "host", "path").orderBy(F.xxhash64("url"), "url", "label")
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, stepSize=0.3, seed=seed, featuresCol="features", labelCol="label")
    return UrlModel(trees.fit(_assembler().transform(rows)), shares, overall)


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, id: str = "page_id", url: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_chance`` for every page.

    ``labelled`` has ``url`` and ``blocked``; without it the pages that a rule
    decides serve as labelled URLs. Null URLs have an empty host and path and
    are judged like any other URL without one. Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select(F.col(id).alias("id"), F.col(url).alias("url")).select("id", "url", host.alias("host"), path.alias("path"))
    ruled = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        marks = ruled.where("rule is not null").withColumn("blocked", F.col("rule.verdict") == "block")
    else:
        marks = labelled.select("url", host.alias("host"), path.alias("path"), "blocked")
    scored = train(marks).score(ruled, "url", "host", "path")
    guess = F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "id", "host", "path", F.col("rule.site").alias("rule"), F.coalesce("rule.verdict", guess).alias("verdict"), "blocked_chance"
    )

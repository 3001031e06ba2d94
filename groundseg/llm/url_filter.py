"""Which urls to crawl or keep: curated host and path rules, and association rules mined from what those decide."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundseg.llm.rows import staged, with_columns

#: Tokens of a mined rule at most.  Frequent combinations of them and a verdict number at most 2**11 / support.
RULE_TOKENS = 10


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``place``, a host with the beginning of a path."""

    verdict: str
    place: str

    def fits(self) -> Column:
        host, slash, path = self.place.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def _tokens(url: Column) -> Column:
    """All host labels and path segments with their places, and all parts of the query string; numbers count as one."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    parts = {"host": F.reverse(F.split("host", r"\.")), "path": F.split("path", "/"), "query": F.array_sort(F.split(query, "&"))}
    path = F.filter(parts["path"], lambda s: s != "")
    asked = F.transform(F.filter(parts["query"], lambda s: s != ""), lambda s: F.concat(F.lit("query:"), _numberless(s)))
    return F.coalesce(F.array_distinct(F.concat(_placed("host", parts["host"]), _placed("path", path), asked)), F.array().cast("array<string>"))


def _numberless(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _placed(name: str, part: Column) -> Column:
    return F.transform(part, lambda s, i: F.concat(F.lit(name), i.cast("string"), F.lit(":"), _numberless(s)))


def _telling(labelled: DataFrame, support: float) -> dict[str, float]:
    """Frequent tokens, and by how many urls their verdicts differ from what is usual.

    There are at most the mean number of tokens of a url / ``support`` of them.
    """
    blocked = F.count_if(F.col("verdict") == "block")
    n, n_blocked = labelled.agg(F.count("*"), blocked).head()
    tokens = labelled.select(F.explode("tokens").alias("token"), "verdict").groupBy("token").agg(F.count("*").alias("n"), blocked.alias("blocked"))
    return {r["token"]: abs(r["blocked"] - r["n"] * n_blocked / n) for r in tokens.where(F.col("n") >= support * n).collect()}


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> list[tuple[list[str], str, float]]:
    """Token combinations that mostly have one verdict, from ``tokens`` and ``verdict``: (tokens, verdict, confidence).

    A combination goes if a part of it already says the same as surely.  Of a
    url with more than ``RULE_TOKENS`` frequent tokens, the most telling are combined.
    """
    if not labelled.head(1):
        return []
    telling = labelled.sparkSession.sparkContext.broadcast(_telling(labelled, support))

    def most_telling(tokens: pa.Array) -> list:
        gain = telling.value
        return [pa.array([sorted((t for t in own if t in gain), key=lambda t: (-gain[t], t))[:RULE_TOKENS] for own in tokens.to_pylist()], pa.list_(pa.string()))]

    items = with_columns(labelled, "items array<string>", most_telling, text="tokens", keep=["verdict"])
    items = items.select(F.array_append("items", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("=")) & ~F.exists("antecedent", lambda t: F.startswith(t, F.lit("="))))
    found: list[tuple[list[str], str, float]] = []
    for r in sorted(rules.select("antecedent", "consequent", "confidence").collect(), key=lambda r: (len(r[0]), sorted(r[0]))):
        tokens, verdict = set(r["antecedent"]), r["consequent"][0][1:]
        if not any(v == verdict and c >= r["confidence"] and tokens > set(t) for t, v, c in found):
            found.append((sorted(tokens), verdict, r["confidence"]))
    return found


def judged(pages: DataFrame, rules: list[Rule], url: str = "url", support: float = 0.01, confidence: float = 0.8, default: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    Urls without a rule get the verdict of the surest mined combination that
    they hold (of equals the longest, then a block), or ``default``.
    """
    names = [c for c in (pages.columns if keep is None else keep) if c.lower() not in ("host", "path", "rule", "verdict", "tokens")]
    host, path = url_parts(F.col(url))
    pages = pages.select(*names, F.col(url).alias("__url"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.place)):  # the longest is asked first
        rule, verdict = F.when(r.fits(), r.place).otherwise(rule), F.when(r.fits(), r.verdict).otherwise(verdict)
    pages = pages.withColumns({"rule": rule, "verdict": verdict, "tokens": _tokens(F.col("__url"))})
    labelled = staged(pages.where("verdict is not null").select("tokens", "verdict"), "url-labels")
    index: dict[str, list[tuple[frozenset, str, tuple]]] = {}
    for tokens, says, sure in mined_rules(labelled, support, confidence):
        index.setdefault(tokens[-1], []).append((frozenset(tokens), says, (sure, len(tokens), says == "block")))
    sent = pages.sparkSession.sparkContext.broadcast(index)

    def compute(tokens: pa.Array) -> list:
        out = []
        for own in tokens.to_pylist():
            own = set(own or ())
            fits = [(rank, says) for t in own for need, says, rank in sent.value.get(t, ()) if need <= own]
            out.append(max(fits)[1] if fits else default)
        return [pa.array(out, pa.string())]

    out = with_columns(pages, "mined string", compute, text="tokens", keep=[*names, "host", "path", "rule", "verdict"])
    return out.withColumn("verdict", F.coalesce("verdict", "mined")).drop("mined")

"""Personal data in documents, and words that give it away, with built-in column functions only.

Emails, IP addresses, payment cards and phone numbers are found by pattern.  A
word can reveal such a value without naming it: if a word hardly ever stands in
a document without one value, whoever reads the word knows the value.  How much
a word t discloses of a value c is its pointwise mutual information with c as a
share of c's own information,

    (log p(c in a document with t) - log p(c)) / -log p(c),

with all counts taken over the different texts of the whole corpus: 1 if the
word never stands without the value, about 0 if it has nothing to do with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundseg.llm.rows import staged

#: Patterns in the order in which spans of one start are listed.  Lookbehinds and
#: possessive repeats find the same matches as plain ones, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: A term is a whole word of letters, however short; a text's start and end are borders too.
TERM = r"(?<![\p{L}\p{N}])\p{L}++(?![\p{L}\p{N}])"

#: Characters of a text that are looked through to find a place in it.
BLOCK = 1024

#: Revealing terms that are looked up inside the texts at most; with more, all words are joined to them.
SENT_TERMS = 2000

_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, also where lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes of all values before each one, from 0 on; in blocks, so long arrays stay cheap."""
    block = 512

    def run(part: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(part, start, lambda a, x: F.struct(add(a["total"], x).alias("total"), F.concat(a["before"], F.array(a["total"])).alias("before")))

    def in_blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int"))
        return F.transform(starts, lambda i: run(F.slice(v, i * block + 1, block)))

    def joined(inner: Column) -> Column:
        outer = run(F.transform(inner, lambda b: b["total"]))["before"]
        return F.flatten(F.zip_with(inner, outer, lambda b, o: F.transform(b["before"], lambda x: add(x, o))))

    return _with(_with(values, in_blocks), joined)


def _spans(text: Column, found: Column, pattern: str, kind: str, rank: int) -> Column:
    """Where the matches ``found`` of a pattern stand: the text between them has the rest of the lengths."""
    between = F.transform(F.split(text, pattern, -1), lambda p: F.char_length(p).cast("bigint"))
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, m: gap + F.char_length(m))
    ends = _with(steps, lambda v: F.zip_with(_running(v, lambda a, x: a + x), v, lambda before, step: before + step))
    spans = F.zip_with(ends, found, lambda end, m: F.struct((end - F.char_length(m)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("value")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array()).cast(_SPAN)


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when((n - i) % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _only_valid(kind: str) -> Column:
    return F.filter(f"__{kind}", lambda s: _valid(kind, s["value"]))


def base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: emails, IP addresses, cards and phone numbers, sorted by start.

    Places are code points, ends exclusive.  A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("base").withColumns({f"__{k}": F.regexp_extract_all(text, F.lit(p), 0) for k, p in PATTERNS.items()})
    docs = docs.withColumns({f"__{k}": _spans(text, F.col(f"__{k}"), p, k, i) for i, (k, p) in enumerate(PATTERNS.items())})
    kinds = [_only_valid(k) for k in PATTERNS]
    return docs.withColumn("base", F.array_sort(F.concat(*kinds))).drop(*(f"__{k}" for k in PATTERNS))


def _entity(span: Column) -> Column:
    """A value's kind and its normal form: digits only, or lower case."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return F.concat_ws(":", span["kind"], F.lower(F.when(span["kind"].isin("card", "phone"), digits).otherwise(span["value"])))


def _text_key() -> Column:
    return F.concat_ws(":", F.xxhash64("text"), F.char_length("text"))


def _different_texts(docs: DataFrame) -> DataFrame:
    """One row for each text of ``base_spans``: its key ``doc``, distinct ``words`` outside the values, distinct ``entities``, and ``origin``.

    The origin is the smallest hash of three words in a row, which near copies
    mostly share and other texts hardly ever do; only texts with values have one.
    """
    plain = F.when(F.size("base") > 0, _replaced("base", lambda s: F.lit(" "))).otherwise(F.col("text"))
    # Each word is folded by itself, since lower case can bring in characters that are no letters.
    words = F.split(F.lower(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), " ")
    docs = docs.where("text is not null").select(_text_key().alias("doc"), words.alias("words"), F.array_distinct(F.transform("base", _entity)).alias("entities"))
    three = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"), F.slice("words", 3, F.size("words")).alias("c"))
    origin = F.when(F.size("entities") > 0, F.array_min(F.transform(three, lambda x: F.xxhash64(x))))
    return docs.select("doc", F.array_distinct("words").alias("words"), "entities", origin.alias("origin")).dropDuplicates(["doc"])


def _alike(found: DataFrame, name: str) -> DataFrame:
    """How many texts (``count``) hold each ``name``, and ``same``, which is equal for those found in exactly the same texts."""
    return found.groupBy(name).agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("doc")).alias("same"))


def revealing_terms(texts: DataFrame, least_contexts: int, threshold: float) -> DataFrame:
    """Each ``term`` that discloses some value from ``threshold`` on, with its greatest ``disclosure``.

    Pairs seen in texts of fewer than ``least_contexts`` origins tell nothing:
    copies of one text are one.  Nor do pairs that chance alone would bring
    about among so many terms, as it does with values found in many texts.
    Terms found in exactly the same texts are compared as one, and so are values.
    """
    total = texts.count()
    held = texts.where(F.size("entities") > 0)
    values = _alike(held.select("doc", F.explode("entities").alias("entity")), "entity").where(F.col("count") >= least_contexts)
    values = values.groupBy("same", "count").agg(F.min("entity").alias("entity")).select("entity", F.col("count").alias("of_value"))
    holders = held.select("doc", "origin", F.explode("entities").alias("entity")).join(values, "entity")
    holders = staged(holders.select("doc", "origin", "entity", "of_value"), "value-texts")
    words = held.join(holders.select("doc").distinct(), "doc").select("doc", F.explode("words").alias("term")).where(F.col("term").rlike(rf"^{TERM}\z"))
    words = staged(words, "value-terms")
    # Terms are counted in all texts first and joined then, so the words themselves are never shuffled.
    everywhere = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("of_term")).where(F.col("of_term") >= least_contexts)
    terms = _alike(words, "term").where(F.col("count") >= least_contexts).join(everywhere, "term")
    # A disclosure from the threshold on takes this share of a term's texts at least, for the rarest value.
    least_share = (least_contexts / max(total, least_contexts)) ** (1 - threshold)
    terms = staged(terms.where(F.col("count") >= F.col("of_term") * least_share * (1 - 1e-9)), "value-terms")
    compared = terms.groupBy("same", "count", "of_term").agg(F.min("term").alias("term"))
    pairs = words.join(compared.select("term", "same", "count", "of_term"), "term").join(holders, "doc")
    pairs = pairs.groupBy("same", "count", "of_term", "entity", "of_value").agg(F.count("*").alias("together"), F.count_distinct("origin").alias("contexts"))
    information = -F.log2(F.col("of_value") / F.lit(float(max(total, 1))))
    gain = F.log2(F.col("together") / F.col("of_term")) + information
    pairs = pairs.where((F.col("contexts") >= least_contexts) & (information > 0) & (F.col("together") * gain > F.log2(F.lit(float(everywhere.count() + 1)))))
    scored = pairs.withColumn("disclosure", F.try_divide(gain, information)).where(F.col("disclosure") >= threshold)
    scored = scored.groupBy("same", "count", "of_term").agg(F.max("disclosure").alias("disclosure"))
    return terms.join(scored, ["same", "count", "of_term"]).select("term", "disclosure")


def _found(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` terms of each ``doc``; if they are few, only the texts' words among them become rows."""
    terms = [r["term"] for r in known.select("term").limit(SENT_TERMS + 1).collect()]
    words = F.filter("words", lambda w: w.isin(terms)) if len(terms) <= SENT_TERMS else F.col("words")
    return texts.select("doc", F.explode(words).alias("term")).join(known, "term")


def private_spans(docs: DataFrame, doc_id: str = "doc_id", least_contexts: int = 3, generalise: float = 0.95, remove: float = 0.99) -> DataFrame:
    """``docs`` with ``spans``: all personal data and revealing terms, sorted by start (``start``, ``rank``, ``end``, ``kind``).

    Terms that disclose a value from ``generalise`` on have kind "term", from
    ``remove`` on "secret", wherever they stand.  Repeated rows get the same spans.
    """
    docs = base_spans(docs.drop("spans"))
    texts = staged(_different_texts(docs), "different-texts")
    known = staged(revealing_terms(texts, least_contexts, generalise), "revealing-terms")
    found = _found(texts, known).groupBy("doc")
    secret = F.col("disclosure") >= remove
    found = found.agg(F.collect_list(F.when(secret, F.col("term"))).alias("__secret"), F.collect_list(F.when(~secret, F.col("term"))).alias("__term"))
    docs = docs.withColumn("__doc", _text_key()).join(found.withColumnRenamed("doc", "__doc"), "__doc", "left")

    words = _spans(F.col("text"), F.regexp_extract_all("text", F.lit(TERM), 0), TERM, "term", len(PATTERNS))

    def revealing(s: Column) -> Column:
        known = F.array_contains("__secret", F.lower(s["value"])) | F.array_contains("__term", F.lower(s["value"]))
        return known & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))

    def place(s: Column, kind: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), kind.alias("kind"))

    terms = F.transform(F.filter(words, revealing), lambda s: place(s, F.when(F.array_contains("__secret", F.lower(s["value"])), "secret").otherwise("term")))
    base = F.transform("base", lambda s: place(s, s["kind"]))
    spans = F.when(F.col("__secret").isNotNull(), F.array_sort(F.concat(base, terms))).otherwise(base)
    return docs.withColumn("spans", spans).drop("__doc", "__secret", "__term")


def _part(blocks: Column, start: Column, length: Column) -> Column:
    """Characters of a text that is given in blocks; only the blocks they stand in are read."""
    skipped = start % BLOCK
    held = F.slice(blocks, (F.floor(start / BLOCK) + 1).cast("int"), F.ceil((skipped + length) / BLOCK).cast("int"))
    return F.substring(F.array_join(held, ""), (skipped + 1).cast("int"), length.cast("int"))


def _replaced(spans: str, mask: Callable[[Column], Column]) -> Column:
    """The text with ``mask`` of each span in its place; of spans that overlap, the first one's.  There must be spans."""
    ends = F.transform(spans, lambda s: s["end"])
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), 0)

    def put(v: Column) -> Column:
        def piece(s: Column, done: Column) -> Column:
            gap = _part(v["blocks"], done, F.greatest(s["start"] - done, F.lit(0)))
            return F.concat(gap, F.when(s["start"] < done, "").otherwise(mask(s)))

        last = F.array_max(v["ends"])
        rest = _part(v["blocks"], last, F.size(v["blocks"]) * BLOCK - last)
        return F.concat(F.array_join(F.zip_with(v["spans"], _running(v["ends"], F.greatest), piece), ""), rest)

    return _with(F.struct(F.col(spans).alias("spans"), ends.alias("ends"), blocks.alias("blocks")), put)


def sanitised() -> Column:
    """The text of a row of ``private_spans`` with each span named by its kind, or taken out if it is a secret term."""
    named = _replaced("spans", lambda s: F.when(s["kind"] == "secret", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    return F.when(F.size("spans") > 0, named).otherwise(F.col("text"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(kind: str) -> Column:
    """How many base spans of a kind a row has."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

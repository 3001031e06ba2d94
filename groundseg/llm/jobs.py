"""Jobs over a data folder's tables, each ``job(spark, data_dir) -> DataFrame`` with one row for each input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.llm.contamination import marked
from groundseg.llm.filter_audit import failures, filter_orders
from groundseg.llm.jaccard import Similarity, similar_groups
from groundseg.llm.linear import Recipe, fit, scored
from groundseg.llm.packing import packed, token_pieces
from groundseg.llm.private_data import PATTERNS, listed, number_of, private_spans
from groundseg.llm.quality import QUALITY
from groundseg.llm.repeats import without_repeats
from groundseg.llm.resampling import drawn, weighted
from groundseg.llm.token_counts import token_counts
from groundseg.llm.toxicity import TOXICITY
from groundseg.llm.url_filter import Rule, judged
from groundseg.llm.vectors import linked_vectors
from groundseg.llm.warc import read_archives, write_archives
from groundseg.session import new_work_dir
from groundseg.sources.files import read_table

#: The tokenizer of the training run: its file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _classified(spark: SparkSession, data_dir: str, label: str, recipe: Recipe, threshold: float) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    out = scored(docs, fit(docs, labels, label, recipe), keep=["doc_id"])
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones that are not held out."""
    return _classified(spark, data_dir, "toxic", TOXICITY, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; under 0.3 it counts as junk."""
    return _classified(spark, data_dir, "quality", QUALITY, 0.3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = marked(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_groups(docs, Similarity(3, 90)).drop("key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file(), 4096, END_ID, keep=["doc_id"])
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer_file(), keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > 2048)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document by kind, where it stands, and the terms that give it away."""
    found = private_spans(read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return found.select("doc_id", *(number_of(k).alias(f"n_{k}") for k in PATTERNS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked from cosine 0.9 on: links of each, its group, and the one that a group keeps."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


#: Curated verdicts on hosts and paths.
URL_RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by the curated rules or by what is mined from them."""
    return judged(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES, keep=["page_id"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared work folder, and list what the archives hold."""
    folder = new_work_dir(spark, "warc") + "/archives"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    ids = [F.expr(f"try_cast({c} as bigint)").alias(c) for c in ("page_id", "refers_to")]
    return read_archives(spark, folder).select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove at each step of each of their 120 orders, by source."""
    failed = failures(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"), keep=["doc_id", "source"])
    return filter_orders(failed, read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur again, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.size("removed").cast("long")
    return without_repeats(docs, 400, keep=["doc_id"]).select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), size.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for words that are common in the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drawn(weighted(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])).select("doc_id", "n_features", "weight", "score", "rank")

"""From raw documents to packed training sequences: five stages, each written and read again before the next.

A stage is called with the session, the documents that the stage before it left,
and the folder with the other tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.llm.contamination import marked
from groundseg.llm.jaccard import Similarity, one_of_each_group
from groundseg.llm.jobs import END_ID, held_out, tokenizer_file
from groundseg.llm.linear import fit, scored
from groundseg.llm.packing import packed, token_pieces
from groundseg.llm.private_data import private_spans, sanitised
from groundseg.llm.rows import staged
from groundseg.llm.toxicity import TOXICITY
from groundseg.sources.files import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out()), "toxic", TOXICITY)
    return scored(docs, model, "toxicity_score").where("toxicity_score < 0.5").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by sharing four fifths of their five-word shingles; all without words stay."""
    return one_of_each_group(docs, Similarity(5, 80))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    return marked(docs, read_table(spark, data_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that give it away masked in their texts."""
    clean = private_spans(docs).withColumn("text", sanitised())
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 4096."""
    return packed(token_pieces(docs, tokenizer_file(), 4096, END_ID, keep=["doc_id"]), 4096)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("private data", without_private_data),
    ("packing", into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

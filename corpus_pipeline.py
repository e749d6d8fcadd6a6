"""From raw documents to a training run: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds
the tables that some stages learn from or compare with (labels, benchmark). The
result of a stage is written as Parquet and read back as the next one's docs.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontamination import find_items
from pitwall.llm.jaccard_join import similar_documents
from pitwall.llm.members import may_hold, member_filter
from pitwall.llm.mixing import training_order
from pitwall.llm.personal_data import redact
from pitwall.llm.tables import read, stage
from pitwall.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score, learned from the labels, does not reject."""
    model = fit_toxicity(docs.select("doc_id", "text"), read(spark, folder, "labels").select("doc_id", "toxic"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Only texts whose doc_id may be that of a copy, or occur more than once, are shuffled.
    """
    ids = similar_documents(docs).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max(F.col("doc_id") != F.col("component_id")).alias("copy")
    )
    ids = stage(ids.where("copy or rows > 1"), "copied-documents")
    listed = member_filter(ids.select("doc_id"))
    may_be_listed = F.pandas_udf(lambda doc_id: pd.Series(may_hold(listed, doc_id.to_numpy())), "boolean")
    open_ = F.col("doc_id").isNull() | may_be_listed(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    rest = docs.where(open_).join(ids.where("copy").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.where(~open_).unionByName(rest.select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_items(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs

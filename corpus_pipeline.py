"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, redact, encode.

Every stage takes the session, the documents that the stage before kept, and the
folder of tables, and works on all of them.  All but the last return the columns
of the documents.  Null texts count as empty ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import decontaminate, jaccard_join, piece_codec, quality_classifier
from loomstat.llm.batches import filter_texts, rewrite_texts
from loomstat.llm.queries import piece_model, table
from loomstat.llm.secret_scan import redact
from loomstat.sources.fs import checkpoint_folder
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

THRESHOLD = 0.7


def _with_row_key(docs: DataFrame) -> DataFrame:
    """`docs` with a hash of id and text, as an id may stand for several texts."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels of these documents, rejects."""
    model = quality_classifier.fit(docs, table(spark, folder, "labels"))
    return filter_texts(docs, lambda: lambda texts: [model.score(t) >= THRESHOLD for t in texts])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 of their runs of five words, keep the one with the smallest id.

    Of rows that share id and text one stays.  Rows without an id cannot be told apart, so all of them stay.
    """
    keyed = _with_row_key(docs.where("doc_id is not null"))
    groups = jaccard_join.similar_documents(keyed, n=5, percent=80, id_col="row_key")
    first = F.min(F.struct("doc_id", "row_key"))["row_key"].alias("row_key")
    firsts = groups.select("row_key", "component_id").distinct().join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first)
    kept = keyed.join(firsts, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)
    return kept.union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    keyed = _with_row_key(docs)
    leaks = decontaminate.find_leaks(keyed, table(spark, folder, "benchmark"), id_col="row_key")
    return keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return rewrite_texts(docs, redact).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return piece_codec.encode_documents(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; each result is written to the checkpoint folder and read again by the next stage."""
    kept = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{kept}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)

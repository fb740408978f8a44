"""Reports of the operators over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import (
    chat_format, conversation_trie, decontaminate, jaccard_join, piece_codec, quality_classifier, sharding, simhash, token_counts, url_filter,
    vector_search, whitening,
)
from loomstat.llm.batches import map_texts
from loomstat.llm.secret_scan import KINDS, find_secrets, listed
from loomstat.sources.fs import checkpoint_folder
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL; `rule` names the site rule that decided, `pattern` any other."""
    found = url_filter.filter_urls(table(spark, folder, "pages"))
    return found.select(
        "page_id", "host", "path", F.when(F.col("by_site_rule"), F.col("rule")).alias("rule"), "verdict",
        F.when(~F.col("by_site_rule"), F.col("rule")).alias("pattern"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their runs of four words."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"), n=4, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of each document; the slot map is stored in the checkpoint folder."""
    maps = f"{checkpoint_folder(spark)}/slot-map-{uuid.uuid4()}"
    placed = sharding.shard_documents(table(spark, folder, "documents"), maps)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from the training examples of each conversation: its turns, and all text trained on."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(table(spark, folder, "documents"), piece_model())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by known form, a digest of those spans, and all spans."""
    def start():
        def digest(text: str) -> tuple:
            spans = find_secrets(text)
            known = [s for s in spans if s.kind != "entropy"]
            counts = (sum(s.kind == kind for s in known) for kind in KINDS[:3])
            return *counts, hashlib.sha256(listed(known).encode()).hexdigest(), listed(spans)

        return lambda texts: [digest(t) for t in texts]

    fields = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    return map_texts(table(spark, folder, "documents"), start, fields)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model that never saw the held-out quarter of the labels."""
    docs = table(spark, folder, "documents")
    model = quality_classifier.fit(docs, table(spark, folder, "labels"))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to token ids and decoded again."""
    return piece_codec.round_trip(table(spark, folder, "documents"), piece_model())


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The openings that conversations share, with what caching each would save."""
    return conversation_trie.shared_openings(table(spark, folder, "conversations"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the four main components, scaled to variance one; deviations beyond 64 bits are null."""
    white = whitening.whiten(table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

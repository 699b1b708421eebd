"""Jobs that run the corpus operators on a source directory's tables with default settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from touchline.functions.expressions import named_exprs
from touchline.llm import (
    bpe,
    embeddings,
    language,
    mixing,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from touchline.sources.inputs import table_path
from touchline.sources.scratch import new_scratch_path

BPE_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(table_path(source_dir, table))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir}/{name}"


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text")
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    path = resolve_vocabulary_path(BPE_VOCABULARY, tokenizer_dir)
    return bpe.encode_and_decode(
        read(spark, source_dir, "documents"), path, packed=True
    ).select(
        "doc_id",
        *named_exprs(n_tokens="length(token_ids) DIV 4"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, component id and ``kept`` flag."""
    groups = embeddings.find_embedding_duplicates(read(spark, source_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def unigram_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under unigram segmentation."""
    path = resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    with_counts = token_counts.count_tokens(read(spark, source_dir, "documents"), path)
    return with_counts.select("doc_id", "n_tokens")


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a third of the documents from training."""
    docs = read(spark, source_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "lang_shares"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read(spark, source_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        *named_exprs(
            score="toxicity",
            predicted=f"int(toxicity >= {toxicity.TOXICITY_THRESHOLD})",
        ),
        "toxic_clauses",
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, in a scratch directory by default, and list its records."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read(spark, source_dir, "pages"), archive_dir)
    captures = warc.read_archive(spark, archive_dir)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds; null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py <directory with documents and labels> <output directory>

Each stage consumes the full output of the previous one and ignores columns outside the
``documents`` schema. All stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from touchline.llm import bpe, jobs, language, mixing, simhash, toxicity
from touchline.session import session_builder
from touchline.sources.scratch import materialize, tidying_up

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``.

    Null and empty texts are treated as non-toxic. Duplicate rows are all kept or all dropped.
    """
    train_df = jobs.read(spark, sf_dir, "documents")
    labels_df = jobs.read(spark, sf_dir, "labels")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(train_df, labels_df)
    )
    return scored_df.where(col("toxicity") < toxicity.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, has no letters or has no dominant language.

    The model is fitted on documents with a ``lang`` label, and that column is left unchanged. If
    no document is labelled, languages cannot be scored, so every text with a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.where(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Blank texts form a single group."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2, 3, treating null as a source.

    Upsampled rows keep their id. The total word count is approximately preserved.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    plan_df = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(plan_df).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids``, token count and decoded text.

    Null and empty texts produce no tokens.
    """
    vocab_path = jobs.resolve_vocabulary_path(jobs.BPE_VOCABULARY)
    decoded_df = bpe.encode_and_decode(docs.select(DOCUMENT_COLUMNS), vocab_path)
    return decoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with tidying_up():
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()

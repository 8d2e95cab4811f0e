"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes a session, the output of the previous stage, and the input table directory. All but the
last return rows of `docs` with the schema unchanged. Handling of null, empty and duplicate rows is
documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.llm.decontamination import drop_contaminated
from salesloom.llm.jaccard_join import drop_near_duplicates
from salesloom.llm.jobs import mixing_rates, read_corpus_table, store_tokens
from salesloom.llm.mixing import mix, compute_source_sizes
from salesloom.llm.quality import drop_low_quality
from salesloom.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality. Null and blank texts are dropped."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, treating null as its own source.

    Upsampled rows keep their id. Sources without words are dropped.
    """
    return mix(docs, mixing_rates(compute_source_sizes(docs)))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location and checksum as read back. Null text is treated as empty."""
    return store_tokens(docs, out_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage.

    The token store is written to `out_dir`, which defaults to a new directory on shared storage.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in filter_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return stage(write_stage(spark, docs, sf_dir, out_dir))

"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunetrail.llm.corpus import read_table, read_texts, revise, read_training_labels
from tunetrail.llm.decontamination import find_contamination
from tunetrail.llm.near_duplicates import drop_near_duplicates
from tunetrail.llm.pii import detect_pii, starter_tagger
from tunetrail.llm.quality_classifier import fit_quality_model, score_quality
from tunetrail.llm.queries import packing_layout
from tunetrail.sources.scratch import materialize, working_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    model = fit_quality_model(
        read_texts(spark, sf_dir), read_training_labels(spark, sf_dir, "quality")
    )
    return revise(
        docs, lambda texts: score_quality(texts, model).filter(col("predicted") == 1)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Documents with no words or no ID are all kept."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Uncontaminated documents are unchanged."""

    def decontaminate(texts: DataFrame) -> DataFrame:
        contamination_df = find_contamination(
            texts, read_table(spark, sf_dir, "benchmark")
        )
        return contamination_df.filter(
            (col("n_hit") == 0) | (col("n_hit") < col("n_words"))
        )

    return revise(docs, decontaminate, new_text="clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped, and null text stays null."""
    return revise(
        docs, lambda texts: detect_pii(texts, starter_tagger()), new_text="masked_text"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences and return one row per chunk."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory for the next stage to read."""
    docs = read_texts(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with working_folder(spark, "corpus") as work_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))

"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except
the last preserve their input columns, passing extra columns through unchanged. Null text is treated as empty,
rows with null or duplicate ids are processed as regular documents, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import queries
from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.jaccard_join import drop_near_duplicates
from ledgerlens.llm.mixing import mix
from ledgerlens.llm.packing import pack_documents
from ledgerlens.primitives.storage import scratch_path, short_lived_intermediates
from ledgerlens.session import build_session
from ledgerlens.sources.tables import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return queries.fit_quality_classifier(spark, sf_dir).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs, keep="smallest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (Jaccard similarity >= 80% on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights. Each document is sampled zero to two times."""
    return mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences in the order written by the mix stage, and return the packed segments."""
    return pack_documents(docs, queries.load_encoder(spark), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing all stage outputs to the shared scratch directory."""
    return run_pipeline(spark, sf_dir, scratch_path(spark, "packed"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_path: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet. Write the final result to ``output_path``."""
    docs = queries.read(spark, sf_dir, "documents")
    stage_paths = [*(scratch_path(spark, name) for name, _ in STAGES[:-1]), output_path]
    for (_, stage), path in zip(STAGES, stage_paths, strict=True):
        with short_lived_intermediates(spark):
            docs = publish(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the packed pieces go")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.data_dir, arguments.output)

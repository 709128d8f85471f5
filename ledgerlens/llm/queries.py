"""Predefined queries that run the corpus operators on a directory of Parquet tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import filter_audit
from ledgerlens.llm.embedding_dedup import find_near_duplicate_groups
from ledgerlens.llm.exact_dedup import mark_exact_duplicates
from ledgerlens.llm.jaccard_join import find_similarity_groups
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.mixing import MixConfig, plan_mix
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.posting_index import nearest_neighbours
from ledgerlens.llm.quality_classifier import QualityClassifier
from ledgerlens.llm.source_divergence import audit_sources
from ledgerlens.llm.substring_dedup import remove_repeated_passages
from ledgerlens.llm.suffix_dedup import remove_repeated_bytes
from ledgerlens.llm.token_matrices import read_segments, write_matrices
from ledgerlens.llm.tokenizing import TextEncoder
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.sources.tables import table_path

# Audited filters: too short, repetitive, excessive capitals and symbols. A fifth, E, removes exact duplicates.
FILTERS = {
    "A": filter_audit.fewer_words_than(200),
    "B": filter_audit.distinct_words_under(50),
    "C": filter_audit.capitals_over(3),
    "D": filter_audit.matches_pattern("[#$%&*|]"),
}
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the documents and quality labels in ``data_dir``, excluding the holdout set."""
    labels_df = (
        read(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return QualityClassifier.fit(read(spark, data_dir, "documents"), labels_df)


def load_encoder(spark: SparkSession) -> TextEncoder:
    return TextEncoder.load(spark, TOKENIZER_FILE, end_id=0)


def with_checksums(segments_df: DataFrame) -> DataFrame:
    """Replace each packed segment's token ids with their CRC-32 checksum."""
    return segments_df.select(
        *[
            F.crc32(name).alias("ids_crc32") if name == "ids" else name
            for name in segments_df.columns
        ]
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its first and last match of the three base phrases."""
    scanned_df = scan_licenses(read(spark, data_dir, "documents"))
    base_matches_df = scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["kind"] == "base")
    )
    return base_matches_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        _join_distinct_labels(F.col("base.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(read(spark, data_dir, "documents"), window=50)
    normalised_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at cosine similarity of at least 0.93."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 80% over five-word shingles."""
    return find_similarity_groups(
        read(spark, data_dir, "documents"), shingle_words=5, percent=80
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate documents in id order, split them into 1,024-token sequences and return each segment's position."""
    return with_checksums(
        pack_documents(
            read(spark, data_dir, "documents"),
            load_encoder(spark),
            SEQUENCE_LENGTH,
            ["doc_id"],
        )
    )


def packed_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as best-fit packed matrices of 1,024 tokens per row, then read back every segment."""
    path = scratch_path(spark, "token-matrices")
    written = write_matrices(
        read(spark, data_dir, "documents"), load_encoder(spark), path, SEQUENCE_LENGTH
    )
    return with_checksums(read_segments(written))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a classifier trained without the holdout labels."""
    scored_df = fit_quality_classifier(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(read(spark, data_dir, "documents"), MIX_CONFIG)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return mark_exact_duplicates(read(spark, data_dir, "documents"), keep="largest")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus; return removal counts and a hash of the remaining bytes."""
    deduped_df = remove_repeated_bytes(read(spark, data_dir, "documents"), length=200)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences within each language and each source's ten most overrepresented terms."""
    return audit_sources(read(spark, data_dir, "documents"), min_docs=10, top=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.where(F.col("vec_id") % 20 == 0), k=20
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language and step for every ordering of the five filters, with separate good and toxic counts."""
    flag_cols = (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias(
        "toxic"
    )
    flags_df = read(spark, data_dir, "labels").select("doc_id", *flag_cols)
    return filter_audit.audit_filters(
        read(spark, data_dir, "documents"), FILTERS, "E", flags_df
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

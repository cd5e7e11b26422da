"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import new_scratch_dir, spread
from blotter.errors import DataQualityError
from blotter.llm.bpe import ByteBpe
from blotter.llm.embedding_dedup import find_similar_vectors
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.frames import settle
from blotter.llm.html_text import extract_main_text
from blotter.llm.jaccard import JaccardJoin
from blotter.llm.mixing import Mixture, word_count
from blotter.llm.quality import ImportanceResampler
from blotter.llm.sharding import ShardTree, assign_shards
from blotter.llm.warc import read_archives, resolve_revisits, write_archives
from blotter.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.9 on three-word shingles)."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(documents, width=3, threshold=0.9).components()


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, fitted on the quality labels, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return ImportanceResampler.fit(documents, labels).resample(documents)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard after a ninth is added.

    `size` is the text length in bytes plus one for a separator. `law` names the sharding strategy:
    the shard depends only on the key.
    """
    tree = ShardTree.regular(regions=2, racks=2, shards=2)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, tree).withColumn(
        "grown_shard", tree.grown().locate("doc_id")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(spread(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back each page's record metadata."""
    archive_dir = new_scratch_dir(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    records_df, corrupt_ranges_df = read_archives(spark, archive_dir, payloads=False)
    if corrupt_count := corrupt_ranges_df.count():
        raise DataQualityError(
            f"the archives just written to {archive_dir} have {corrupt_count} gaps"
        )
    return resolve_revisits(records_df).select(
        F.col("page_key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_key").cast("long").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `standard_mixture` samples from each document, including repeats."""
    documents = read_table(spark, data_dir, "documents")
    sizes_df = settle(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return (
        standard_mixture(sizes_df, F.col("size"))
        .plan(sizes_df)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def standard_mixture(documents: DataFrame, size: Column) -> Mixture:
    """Fit a mixture with a 150% budget, round-robin weights of 3, 1, 2 and at most 2x upsampling."""
    return Mixture.fit(documents, size, weights=(3, 1, 2), budget=1.5, max_repeats=2)


def token_digests(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode and decode each text with the standard vocabulary, and hash both results."""
    tokenized_df = ByteBpe.load(VOCABULARY_FILE).round_trip(
        spread(documents.select("doc_id", "text"))
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr("sha2(array_join(token_ids::array<string>, ' '), 256) AS ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )

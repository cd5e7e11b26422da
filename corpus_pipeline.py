"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and tokenize.

Every stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.cluster import new_scratch_dir
from blotter.llm.exact_dedup import drop_exact_duplicates
from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.mixing import word_count
from blotter.llm.quality import ImportanceResampler
from blotter.llm.queries import standard_mixture, token_digests
from blotter.session import build_session
from blotter.sources.snapshots import SnapshotStore
from blotter.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled good, or all if the labels yield no threshold."""
    return ImportanceResampler.fit(docs, read_table(spark, sf_dir, "labels")).transform(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Up- or downsample each source, including null, to its target. Copies keep their `doc_id`."""
    return standard_mixture(docs, word_count("text")).transform(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (empty for null text) and digests that verify the round trip."""
    return token_digests(docs, "token_ids")


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup_jaccard", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet for the next stage.

    `folder` defaults to a new shared scratch directory. Pass the folder of an earlier run to reuse
    its completed stages.
    """
    store = SnapshotStore(spark, folder or new_scratch_dir(spark), "stage")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (store.get(name) or store.put(name, stage(spark, docs, sf_dir))).read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--folder", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.folder).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()

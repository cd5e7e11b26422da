"""Queries that backfill the streaming jobs from stored tables.

Each table is replayed in two batches. The stream stops after the first and resumes from its
checkpoint for the second, as it would between two scheduled runs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import run_concurrently, new_scratch_dir, spread
from blotter.columns import UPDATED_ON
from blotter.functions.draws import uniform
from blotter.models.newton import fit_logistic
from blotter.models.registry import ModelRegistry
from blotter.models.trees import fit_boosted_trees
from blotter.operators.comparison import CHAMPION
from blotter.operators.history import start_of_day
from blotter.queries import inputs
from blotter.sources.tables import read_table
from blotter.streaming.base import StreamJob
from blotter.streaming.incidents import (
    DailyCountStream,
    HistoryStream,
    DeduplicationStream,
)
from blotter.streaming.pages import EnrichmentStream
from blotter.streaming.requests import ScoringStream

HISTORY_AS_OF = date(2025, 7, 1)
CHAMPION_CHANGE_DATE = date(2025, 7, 16)

_SECOND_BATCH_START_DATE = date(2024, 10, 1)


def stream_ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incidents into a history table partitioned by month and read the trailing year."""
    job = HistoryStream(spark, new_scratch_dir(spark), new_scratch_dir(spark))
    _replay_incidents(job, data_dir)
    return job.read_window(HISTORY_AS_OF)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incidents into a deduplicated table with one row per record version."""
    job = DeduplicationStream(spark, new_scratch_dir(spark), new_scratch_dir(spark))
    _replay_incidents(job, data_dir)
    return job.read()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed incidents into record and arrest counts per day and district."""
    job = DailyCountStream(spark, new_scratch_dir(spark), new_scratch_dir(spark))
    _replay_incidents(job, data_dir)
    return job.read()


def stream_enrich_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the portal pages into a table of enriched records."""
    stations_df = inputs.stations(spark, data_dir)
    job = EnrichmentStream(
        spark, new_scratch_dir(spark), new_scratch_dir(spark), stations_df
    )
    pages_df = inputs.pages(spark, data_dir)
    is_first_batch = uniform(0, "delivery", "page_id") < 0.5
    job.replay(pages_df.filter(is_first_batch))
    job.replay(pages_df.filter(~is_first_batch))
    return job.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests, switching the champion from logistic regression to boosted trees."""
    training_set = inputs.build_serving_training_set(
        inputs.load_latest_train_test(spark, data_dir)
    )
    champions = run_concurrently(
        spark, lambda trainer: trainer(training_set), (fit_logistic, fit_boosted_trees)
    )
    output_dir = new_scratch_dir(spark)
    registry = ModelRegistry(spark, output_dir)
    job = ScoringStream(spark, new_scratch_dir(spark), output_dir, registry)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    is_first_batch = F.col("received_at") < start_of_day(CHAMPION_CHANGE_DATE)
    for champion, batch_filter in zip(
        champions, (is_first_batch, ~is_first_batch), strict=True
    ):
        registry.register(champion, CHAMPION)
        job.replay(requests_df.filter(batch_filter))
    return job.read().drop("instances", "scored_at")


def _replay_incidents(job: StreamJob, data_dir: str) -> None:
    raw_df = spread(read_table(job.spark, data_dir, "incidents"))
    is_first_batch = F.col(UPDATED_ON) < start_of_day(_SECOND_BATCH_START_DATE)
    job.replay(raw_df.filter(is_first_batch))
    job.replay(raw_df.filter(~is_first_batch))

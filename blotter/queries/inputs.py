"""Input loaders, helpers and date constants shared by several queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.cluster import new_scratch_dir, spread
from blotter.columns import DATE, SERVING_FEATURES
from blotter.models.base import TrainingSet
from blotter.operators.pairs import Pair, get_latest_complete_run
from blotter.operators.sampling import split_by_date
from blotter.plans.features import FeaturePipeline
from blotter.sources.incidents import parse_raw_incidents, parse_sites
from blotter.sources.metrics import MetricsTable
from blotter.sources.snapshots import QUARANTINE, ROWS, SnapshotStore
from blotter.sources.tables import read_table

# Run date of the latest extract.
RUN_DAY = date(2025, 8, 1)
# In date-based splits, incidents on or after this date go to the test set.
TEST_START_DATE = "2025-03-01"


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the incidents table."""
    return parse_raw_incidents(read_table(spark, data_dir, "incidents"))


def load_repartitioned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parsed incidents, repartitioned across all cores for expensive per-row work."""
    return parse_raw_incidents(spread(read_table(spark, data_dir, "incidents")))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the stations table."""
    return parse_sites(read_table(spark, data_dir, "stations"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portal pages from the latest extract."""
    return spread(read_table(spark, data_dir, "portal_pages"))


def with_date_split(df: DataFrame) -> DataFrame:
    """Add a train/test `split` column based on the incident date."""
    return split_by_date(df, DATE, TEST_START_DATE)


def load_latest_train_test(spark: SparkSession, data_dir: str) -> Pair:
    """Load the complete feature rows from the latest run that has both train and test splits."""
    return get_latest_complete_run(read_table(spark, data_dir, "feature_rows")).pair


def build_serving_training_set(splits: Pair) -> TrainingSet:
    """Build a training set from the train split, using the features available at serving time."""
    return TrainingSet.of(splits.train, SERVING_FEATURES)


def create_feature_pipeline(
    spark: SparkSession, run_date: date | None = None
) -> FeaturePipeline:
    """Create a feature pipeline in a new scratch directory."""
    return FeaturePipeline(spark, new_scratch_dir(spark), run_date or RUN_DAY)


def create_metrics_table(spark: SparkSession) -> MetricsTable:
    """Create a metrics table in a new scratch directory."""
    return MetricsTable(spark, new_scratch_dir(spark))


def write_and_read_back(
    table_name: str, df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Write a table snapshot, quarantining any rejected rows alongside it, and read it back."""
    spark = df.sparkSession
    pending_snapshot = SnapshotStore(
        spark, f"{new_scratch_dir(spark)}/{table_name}"
    ).draft(RUN_DAY)
    pending_snapshot.write_all(
        {ROWS: df} if rejected_df is None else {ROWS: df, QUARANTINE: rejected_df}
    )
    return pending_snapshot.commit().read()

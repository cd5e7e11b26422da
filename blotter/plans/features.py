"""The monthly feature pipeline, from extracted pages to model-ready train and test sets.

Each stage writes its output and fitted state under the run date and records its metrics in the
metrics table. Completed stages are reused, so an interrupted run can be resumed by running it
again.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import pairwise
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import run_concurrently, create_small_df
from blotter.columns import (
    DATE,
    DISTANCE,
    ENCODED_FEATURES,
    FEATURES,
    COLUMNS_TO_SCALE,
    SPLIT,
    TEST,
    TRAIN,
    existing_columns,
)
from blotter.errors import ConfigurationError, NotFoundError
from blotter.operators.balancing import balance
from blotter.operators.cleaning import Cleaning
from blotter.operators.correlation import correlation_matrix
from blotter.operators.encoding import IncidentEncoder
from blotter.operators.enrichment import enrich, has_position
from blotter.operators.history import Interval
from blotter.operators.imputation import GapFiller
from blotter.operators.pairs import Pair
from blotter.operators.preprocessing import Preprocessor
from blotter.operators.profiling import HistoryProfile
from blotter.operators.reports import balance_report, split_report
from blotter.operators.sampling import stratified_split
from blotter.operators.scaling import SigmaBounds, StandardScaler
from blotter.operators.selection import FeatureSelection
from blotter.operators.validation import require_complete
from blotter.plans.ingestion import (
    STATIONS,
    ExistingHistory,
    RollingHistory,
    land_extract,
)
from blotter.settings import DEFAULTS, FeatureSettings
from blotter.sources.metrics import MetricsTable
from blotter.sources.snapshots import ROWS, PendingSnapshot, Snapshot, SnapshotStore

log = logging.getLogger(__name__)

ML_READY = "ml_ready"
# Directories for a run's history metrics and the correlation matrix of its final train set.
HISTORY_METRICS = "history_figures"
CORRELATIONS = "correlations"
# Stages partitioned by run date, in order. The preceding raw stage is partitioned by month.
DATED_STAGES = (
    "merged",
    "enriched",
    "split",
    "outliers",
    "encoded",
    "scaled",
    "balanced",
    ML_READY,
)

# Location of a stage's fitted state within its snapshot.
_FITTED = "fitted"
_ROW_TABLES = (ROWS, TRAIN, TEST)


@dataclass(frozen=True)
class BuildResult:
    """The snapshots of a run's stages, in order. Empty if the extract had no records."""

    stages: dict[str, Snapshot]

    @classmethod
    def newest(cls, spark: SparkSession, folder: str) -> "BuildResult":
        """Load the latest run in `folder` that completed all of `DATED_STAGES`."""
        stores = {
            stage: SnapshotStore(spark, f"{folder}/{stage}") for stage in DATED_STAGES
        }
        for run_date in reversed(stores[ML_READY].keys()):
            stages = {stage: store.get(run_date) for stage, store in stores.items()}
            if all(stages.values()):
                return cls(stages)
        raise NotFoundError(f"{folder} holds no complete feature build")

    @property
    def status(self) -> str:
        """'success', or 'no_data' for an empty extract."""
        return "success" if self.stages else "no_data"

    def records(self, stage: str, split: str | None = None) -> int:
        """Return a stage's row count, for one split or in total."""
        tables = [split] if split else _ROW_TABLES
        return sum(self._counts.get((stage, table), 0) for table in tables)

    def pair(self, stage: str = ML_READY) -> Pair:
        """Return a stage's train and test sets."""
        return Pair.stored_in(self.stages[stage])

    def selected_features(self) -> list[str]:
        """Return the features of the model-ready datasets, most informative first."""
        return load_feature_selection(self.stages[ML_READY]).kept

    def preprocessor(self) -> Preprocessor:
        """Load the fitted imputer, encoder and scaler needed for scoring."""
        spark = self.stages["split"].spark
        return Preprocessor(
            GapFiller.load(spark, self.stages["split"].path(_FITTED)),
            IncidentEncoder.load(spark, self.stages["encoded"].path(_FITTED)),
            StandardScaler.load(spark, self.stages["scaled"].path(_FITTED)),
        )

    @property
    def summary(self) -> dict[str, int | float]:
        """Row counts and retention rates, based on the data each stage actually wrote."""
        raw_count = self.records("merged")
        enriched_count = self.records("enriched")
        train_count = self.records("split", TRAIN)
        balanced_count = self.records("balanced")
        final_train_count = self.records(ML_READY, TRAIN)
        final_test_count = self.records(ML_READY, TEST)
        return {
            "raw_records": raw_count,
            "enriched_records": enriched_count,
            "train_records": train_count,
            "test_records": self.records("split", TEST),
            "balanced_records": balanced_count,
            "final_train_records": final_train_count,
            "final_test_records": final_test_count,
            "final_features": len(self.selected_features()),
            "enrichment_retention_pct": _percent(enriched_count, raw_count),
            "balancing_change_pct": _percent(balanced_count - train_count, train_count),
            "total_final_records": final_train_count + final_test_count,
            "overall_retention_pct": _percent(
                final_train_count + final_test_count, raw_count
            ),
        }

    @property
    def funnel(self) -> dict[str, float]:
        """Each stage's row count as a percentage of the previous stage's, starting from merged."""
        row_counts = {stage: self.records(stage) for stage in DATED_STAGES}
        row_counts["balanced"] += self.records("scaled", TEST)
        return {
            f"{stage}_retention_pct": _percent(row_counts[stage], row_counts[previous])
            for previous, stage in pairwise(row_counts)
        }

    @cached_property
    def _counts(self) -> dict[tuple[str, str], int]:
        """Row counts by stage and table, computed in a single job."""
        tagged_dfs = [
            snapshot.read(table).selectExpr(f"'{stage}' AS stage", f"'{table}' AS name")
            for stage, snapshot in self.stages.items()
            for table in _ROW_TABLES
            if table in snapshot.tables
        ]
        counts_df = reduce(DataFrame.union, tagged_dfs).groupBy("stage", "name").count()
        return {(stage, table): count for stage, table, count in counts_df.collect()}


def load_feature_selection(ml_ready: Snapshot) -> FeatureSelection:
    """Load the feature scores and selection saved with a model-ready snapshot."""
    return FeatureSelection.load(ml_ready.spark, ml_ready.path(_FITTED))


def build_quality_metrics(
    profile_df: DataFrame, null_profile_df: DataFrame
) -> dict[str, object]:
    """Combine an `incident_profile` and a `null_profile` into the metrics for one run."""
    missing_pcts = {
        f"missing_pct_{row.column_name}": row.missing_pct
        for row in null_profile_df.collect()
    }
    return profile_df.first().asDict() | missing_pcts


class FeaturePipeline:
    """The stages of one run in one folder. `run` chains them, and each can also be called alone.

    `on_written` is called with the stage and split name after each split is written, train first.
    Without this callback, the train and test sets are written concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date,
        settings: FeatureSettings = DEFAULTS,
        on_written: Callable[[str, str], None] | None = None,
    ) -> None:
        self.metrics = MetricsTable(spark, folder)
        self._spark = spark
        self._folder = folder
        self._run_date = run_date
        self._settings = settings
        self._on_written = on_written

    def run(
        self,
        pages_df: DataFrame,
        stations_df: DataFrame,
        existing_history: ExistingHistory | None = None,
    ) -> BuildResult:
        """Run all stages from the extracted pages and the raw station list.

        `existing_history` seeds the rolling history if the folder has none from an earlier run.
        """
        if self._run_date.day != 1:
            # A second run in the same month would reuse the landed extract and merge it again.
            raise ConfigurationError(
                f"{self._run_date} is not the first day of a month"
            )
        month = Interval.month_before(self._run_date).start
        history = RollingHistory(
            self._spark, self._folder, self._settings.window_days, existing_history
        )
        interval = history.interval_to_pull(self._run_date)
        raw = land_extract(self._folder, month, interval, pages_df, stations_df)
        if raw is None:
            return BuildResult({})
        merged = history.advance(self._run_date, raw.read())
        # No stage depends on the history metrics, so compute them concurrently.
        tasks = [lambda: self._model_stages(raw, merged), lambda: self._profile(merged)]
        result = BuildResult(self._together(*tasks)[0])
        self._together(
            lambda: self._correlate(result),
            lambda: self._report("summary", result.summary | result.funnel),
        )
        return result

    def figures(self) -> DataFrame:
        """Return a completed run's stored monitoring metrics as a single row of array columns.

        Includes the history's daily record counts, its top ten districts and offence types, and
        the row-major correlation matrix of the selected features in the final train set.
        """
        history = self._stored(HISTORY_METRICS)
        correlations = self._stored(CORRELATIONS)
        selected_features = sorted(load_feature_selection(self._stored(ML_READY)).kept)

        def collect_sorted(
            df: DataFrame, order_by: list[str], **cols_by_alias: str
        ) -> list[Column]:
            entry = F.struct(*dict.fromkeys([*order_by, *cols_by_alias.values()]))
            sorted_entries = F.sort_array(F.collect_list(entry))
            subquery = df.agg(sorted_entries).scalar()
            return [
                subquery[column].alias(alias) for alias, column in cols_by_alias.items()
            ]

        daily_df = history.read("days")
        top_df = history.read("top_categories")
        rank_cols = ["category_rank"]
        districts_df, types_df = (
            top_df.dropna(subset=name) for name in ("district", "primary_type")
        )
        return create_small_df(
            self._spark, [(self._run_date,)], "run_date date"
        ).select(
            "run_date",
            *collect_sorted(
                daily_df, ["incident_day"], days="incident_day", day_records="records"
            ),
            *collect_sorted(
                districts_df,
                rank_cols,
                top_districts="district",
                district_records="records",
            ),
            *collect_sorted(
                types_df, rank_cols, top_types="primary_type", type_records="records"
            ),
            F.lit(selected_features).cast("array<string>").alias("feature_names"),
            *collect_sorted(
                correlations.read(),
                ["feature_a", "feature_b"],
                correlations="correlation",
            ),
        )

    def enrich(
        self, incidents_df: DataFrame, stations_df: DataFrame, report: bool = True
    ) -> Snapshot:
        """Add station and calendar columns to the parsed incidents that have coordinates.

        With `report`, also count the incidents without coordinates. A full run already includes
        that count in its raw metrics.
        """

        def build(pending: PendingSnapshot) -> None:
            pending.write(enrich(incidents_df, stations_df))
            if report:
                no_position_count = incidents_df.filter(
                    ~has_position(incidents_df)
                ).count()
                self._report(
                    "enriched",
                    {"records": pending.count(), "no_position": no_position_count},
                )

        return self._stage("enriched", build)

    def split(self, enriched_df: DataFrame) -> Snapshot:
        """Clean the data, drop the date and description, and write a stratified train/test split."""

        def build(pending: PendingSnapshot) -> None:
            cleaning = Cleaning.of(enriched_df)
            cleaning.filler.save(self._spark, pending.path(_FITTED))
            cleaned_df = cleaning.rows.drop(DATE, "description")
            split_df = stratified_split(
                cleaned_df, self._settings.test_share, self._settings.split_seed
            )
            metrics, _ = self._together(
                cleaning.figures,
                lambda: self._write_pair("split", pending, Pair.of(split_df)),
            )
            self._report("cleaning", metrics)
            self.metrics.record_rows(
                self._run_name("split"), split_report(pending.read(TRAIN, TEST))
            )

        return self._stage("split", build)

    def trim(self, splits: Pair) -> Snapshot:
        """Drop station distance outliers, using bounds fitted on the train set."""

        def build(pending: PendingSnapshot) -> None:
            bounds = SigmaBounds.fit(
                splits.train, DISTANCE, self._settings.outlier_sigmas
            )
            bounds.save(self._spark, pending.path(_FITTED))
            outliers = splits.transform(lambda df: df.filter(~bounds.holds()))
            tagged_df = outliers.train.selectExpr("true train").union(
                outliers.test.selectExpr("false")
            )
            (num_train_outliers, num_test_outliers), _ = self._together(
                tagged_df.selectExpr("count_if(train)", "count_if(NOT train)").first,
                lambda: self._write_pair(
                    "outliers", pending, splits.transform(bounds.transform)
                ),
            )
            metrics = {
                "lower_bound": bounds.lower,
                "upper_bound": bounds.upper,
                "train_outliers": num_train_outliers,
                "test_outliers": num_test_outliers,
            }
            self._report("outliers", metrics)

        return self._stage("outliers", build)

    def encode(self, splits: Pair) -> Snapshot:
        """Encode all model input columns as numeric features."""

        def build(pending: PendingSnapshot) -> None:
            encoder = IncidentEncoder.fit(splits.train)
            encoder.save(self._spark, pending.path(_FITTED))
            self._write_pair("encoded", pending, splits.transform(encoder.transform))

        return self._stage("encoded", build)

    def scale(self, splits: Pair) -> Snapshot:
        """Standardize the coordinates and log distance. Features must be non-null and finite."""

        def build(pending: PendingSnapshot) -> None:
            combined_df = splits.train.unionByName(splits.test)
            require_complete(
                combined_df,
                existing_columns(combined_df, [*COLUMNS_TO_SCALE, *ENCODED_FEATURES]),
            )
            scaler = StandardScaler.fit(
                splits.train, existing_columns(combined_df, COLUMNS_TO_SCALE)
            )
            scaler.save(self._spark, pending.path(_FITTED))
            self._write_pair("scaled", pending, splits.transform(scaler.transform))

        return self._stage("scaled", build)

    def balance(self, train_df: DataFrame) -> Snapshot:
        """Balance the classes in the train set. This stage does not use the test set."""

        def build(pending: PendingSnapshot) -> None:
            balanced_df = balance(
                train_df, existing_columns(train_df, FEATURES), self._settings
            )
            written_df = pending.write(balanced_df.withColumn(SPLIT, F.lit(TRAIN)))
            report_df = balance_report(train_df, written_df)
            self.metrics.record_rows(self._run_name("balance"), report_df, by=["stage"])

        return self._stage("balanced", build)

    def select(self, splits: Pair) -> Snapshot:
        """Select informative features and write the model-ready datasets, with the label last."""

        def build(pending: PendingSnapshot) -> None:
            features = existing_columns(splits.train, FEATURES)
            selection = FeatureSelection.fit(
                splits.train, features, settings=self._settings
            )
            selection.save(self._spark, pending.path(_FITTED))
            self._write_pair(ML_READY, pending, splits.transform(selection.transform))
            scores = {
                f"mi_score_{name}": score for name, score in selection.scores.items()
            }
            self._report("selection", selection.figures() | scores)

        return self._stage(ML_READY, build)

    def _model_stages(self, raw: Snapshot, merged: Snapshot) -> dict[str, Snapshot]:
        stages = {"raw": raw, "merged": merged}
        stages["enriched"] = self.enrich(
            merged.read(), raw.read(STATIONS), report=False
        )
        stages["split"] = self.split(stages["enriched"].read())
        stages["outliers"] = self.trim(Pair.stored_in(stages["split"]))
        stages["encoded"] = self.encode(Pair.stored_in(stages["outliers"]))
        stages["scaled"] = self.scale(Pair.stored_in(stages["encoded"]))
        stages["balanced"] = self.balance(stages["scaled"].read(TRAIN))
        test_df = stages["scaled"].read(TEST)
        stages[ML_READY] = self.select(
            Pair(stages["balanced"].read().select(*test_df.columns), test_df)
        )
        return stages

    def _profile(self, merged: Snapshot) -> None:
        def build(pending: PendingSnapshot) -> None:
            profile = HistoryProfile.of(merged.read())
            pending.write_all(
                {"days": profile.days(), "top_categories": profile.top_categories()}
            )
            no_position_count = F.count_if(~has_position(profile.incidents)).alias(
                "no_position"
            )
            self._report("raw", profile.figures(no_position_count))

        self._stage(HISTORY_METRICS, build)

    def _correlate(self, result: BuildResult) -> None:
        features = sorted(result.selected_features())
        train_df = result.pair().train
        self._stage(
            CORRELATIONS,
            lambda pending: pending.write(_compute_correlations(train_df, features)),
        )

    def _together(self, *tasks: Callable[[], object]) -> list:
        return run_concurrently(self._spark, call, tasks)

    def _stored(self, stage: str) -> Snapshot:
        snapshot = SnapshotStore(self._spark, f"{self._folder}/{stage}").get(
            self._run_date
        )
        if snapshot is None:
            raise NotFoundError(f"the run of {self._run_date} has stored no {stage}")
        return snapshot

    def _stage(self, stage: str, build: Callable[[PendingSnapshot], None]) -> Snapshot:
        store = SnapshotStore(self._spark, f"{self._folder}/{stage}")
        snapshot = store.get_or_build(self._run_date, build)
        log.info("stage %s %s", stage, "reused" if snapshot.reused else "computed")
        return snapshot

    def _write_pair(self, stage: str, pending: PendingSnapshot, splits: Pair) -> None:
        dfs_by_split = {TRAIN: splits.train, TEST: splits.test}
        if self._on_written is None:
            pending.write_all(dfs_by_split)
            return
        for split, df in dfs_by_split.items():
            pending.write(df, split)
            self._on_written(stage, split)

    def _report(self, report: str, metrics: Mapping[str, object]) -> None:
        self.metrics.record(self._run_name(report), metrics)

    def _run_name(self, report: str) -> str:
        return f"{report}_{self._run_date}"


def _compute_correlations(train_df: DataFrame, features: list[str]) -> DataFrame:
    if len(features) > 1:
        return correlation_matrix(train_df, features)
    schema = "feature_a string, feature_b string, pairs bigint, correlation double"
    return create_small_df(train_df.sparkSession, [], schema)


def _percent(numerator: int, denominator: int) -> float:
    return 100 * numerator / denominator if denominator else 0.0

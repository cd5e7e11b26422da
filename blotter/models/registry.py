"""A registry of saved model versions, with aliases that select the version to serve."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.errors import NotFoundError
from blotter.models.base import Classifier
from blotter.models.catalog import load_classifier
from blotter.operators.comparison import (
    CHALLENGER,
    CHAMPION,
    PREVIOUS_CHAMPION,
    promote_challengers,
    roll_back_champions,
)
from blotter.operators.preprocessing import Preprocessor
from blotter.sources import files
from blotter.sources.snapshots import Snapshot, SnapshotStore
from blotter.sources.tables import SCHEMAS

DEFAULT_MODEL_NAME = "arrest_classifier"


class AliasTable:
    """Aliases for all models. Each update writes a new revision, so it is atomic and auditable."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._revisions = SnapshotStore(spark, f"{folder}/aliases", "revision")

    def read(self) -> DataFrame:
        """Return the current `model_name`, `model_alias` and `model_version` rows."""
        latest = self._revisions.latest()
        return (
            latest.read()
            if latest
            else create_small_df(self._spark, [], SCHEMAS["model_aliases"])
        )

    def replace(self, aliases_df: DataFrame) -> None:
        """Write `aliases_df` as the latest revision."""
        self._revisions.put(self._revisions.next_number(), aliases_df)

    def promote(self, models_df: DataFrame) -> None:
        """Promote the challenger to champion for each `model_name` in `models_df`."""
        self.replace(promote_challengers(self.read(), models_df))

    def roll_back(self, models_df: DataFrame) -> DataFrame:
        """Restore the previous champion for each `model_name` in `models_df`.

        Return the names of models that have no previous champion and are left unchanged.
        """
        aliases_df = self.read()
        self.replace(roll_back_champions(aliases_df, models_df))
        previous_champions_df = aliases_df.filter(
            F.col("model_alias") == PREVIOUS_CHAMPION
        )
        return (
            models_df.select("model_name")
            .distinct()
            .join(previous_champions_df, "model_name", "left_anti")
        )


@dataclass(frozen=True)
class RegisteredModel:
    """A loaded model version, with the alias used to resolve it and its saved artifacts."""

    classifier: Classifier
    version: int
    alias: str
    snapshot: Snapshot

    def preprocessor(self) -> Preprocessor:
        """Load the fitted preprocessor that transforms incidents into this model's features."""
        path = self.snapshot.path("preprocessor")
        if not files.exists(self.snapshot.spark, path):
            raise NotFoundError(
                f"version {self.version} was saved without fitted encoders"
            )
        return Preprocessor.load(self.snapshot.spark, path)


class ModelRegistry:
    """Manages the versions of one named model. Concurrent writes to a registry are not safe."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str = DEFAULT_MODEL_NAME
    ) -> None:
        self.spark = spark
        self.name = name
        self.aliases = AliasTable(spark, folder)
        self._versions = SnapshotStore(spark, f"{folder}/models/{name}", "version")

    def versions(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return [int(key) for key in self._versions.keys()]

    def run_id(self, version: int) -> str:
        """Return the run ID under which a version's training metrics are logged."""
        return f"{self.name}_v{version}"

    def version_table(self) -> DataFrame:
        """Return the saved versions in the schema expected by the comparison operators."""
        rows = [
            (self.name, version, self.run_id(version), "READY")
            for version in self.versions()
        ]
        schema = "model_name string, model_version bigint, run_id string, status string"
        return create_small_df(self.spark, rows, schema)

    def register(
        self,
        classifier: Classifier,
        alias: str | None = None,
        preprocessor: Preprocessor | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Save a model and any supporting `tables` as a new version, and return its number."""
        version = self._versions.next_number()
        draft = self._versions.draft(version)
        classifier.save(self.spark, draft.path("classifier"))
        if preprocessor is not None:
            preprocessor.save(self.spark, draft.path("preprocessor"))
        draft.write_all(tables or {})
        draft.commit()
        if alias is not None:
            self.set_alias(alias, version)
        return version

    def set_alias(self, alias: str, version: int | None) -> None:
        """Point `alias` at a saved version, or delete the alias if `version` is None."""
        if version is not None and version not in self.versions():
            raise NotFoundError(f"{self.name} has no version {version}")
        rows = [] if version is None else [(self.name, alias, version)]
        alias_df = create_small_df(self.spark, rows, SCHEMAS["model_aliases"])
        self.aliases.replace(
            self.aliases.read().filter(~self._is_alias(alias)).union(alias_df)
        )

    def version_of(self, alias: str) -> int | None:
        """Return the version that `alias` points to, or None if the alias is not set."""
        row = self.aliases.read().filter(self._is_alias(alias)).first()
        return row.model_version if row else None

    def load(self, alias: str = CHAMPION) -> RegisteredModel:
        """Load the version that `alias` points to."""
        version = self._require(alias)
        snapshot = self._versions.get(version)
        if snapshot is None:
            raise NotFoundError(f"the files of {self.name} version {version} are gone")
        classifier = load_classifier(self.spark, snapshot.path("classifier"))
        return RegisteredModel(classifier, version, alias, snapshot)

    def promote(self) -> None:
        """Promote the challenger to champion, keeping the previous champion for `roll_back`."""
        self._require(CHALLENGER)
        self.aliases.promote(self._own_name())

    def roll_back(self) -> None:
        """Restore the previous champion."""
        self._require(PREVIOUS_CHAMPION)
        self.aliases.roll_back(self._own_name())

    def _require(self, alias: str) -> int:
        version = self.version_of(alias)
        if version is None:
            raise NotFoundError(f"no version of {self.name} has the alias '{alias}'")
        return version

    def _is_alias(self, alias: str) -> Column:
        return (F.col("model_name") == self.name) & (F.col("model_alias") == alias)

    def _own_name(self) -> DataFrame:
        return create_small_df(self.spark, [(self.name,)], "model_name string")

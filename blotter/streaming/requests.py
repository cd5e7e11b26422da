"""Streaming job for incoming scoring requests."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from blotter.models.registry import ModelRegistry, RegisteredModel
from blotter.operators.comparison import CHAMPION
from blotter.plans.scoring import answer_requests
from blotter.sources.ledger import KeyIndex
from blotter.sources.requests import validate_requests
from blotter.sources.snapshots import QUARANTINE, ROWS, PendingSnapshot
from blotter.streaming.base import SnapshotStreamJob


@dataclass
class ScoringStream(SnapshotStreamJob):
    """Scores each request exactly once, using the champion model as of the start of its batch."""

    source = "scoring_requests"
    target = "answers"

    registry: ModelRegistry
    _loaded: RegisteredModel | None = field(default=None, init=False)

    def quarantine(self) -> DataFrame:
        """Return the rejected requests, with the rejection reason in `status`."""
        return self.batches.read_all(QUARANTINE)

    def _write_batch(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        unseen = KeyIndex(self.batches, ["request_id"], "received_at").admit(
            batch.distinct(), pending
        )
        accepted, rejected = validate_requests(unseen)
        responses = answer_requests(accepted, self._champion())
        pending.write_all({ROWS: responses, QUARANTINE: rejected})

    def _champion(self) -> RegisteredModel:
        if self._loaded is None or self._loaded.version != self.registry.version_of(
            CHAMPION
        ):
            self._loaded = self.registry.load(CHAMPION)
        return self._loaded

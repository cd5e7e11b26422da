"""Streaming job for incoming portal pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotter.operators.enrichment import enrich
from blotter.sources.incidents import parse_raw_incidents
from blotter.sources.portal import read_pages
from blotter.sources.snapshots import QUARANTINE, ROWS, PendingSnapshot
from blotter.streaming.base import SnapshotStreamJob


@dataclass
class EnrichmentStream(SnapshotStreamJob):
    """Appends page records enriched with parsed `stations`, keeping their source page and index."""

    source = "portal_pages"
    target = "enriched_records"

    stations: DataFrame

    def quarantine(self) -> DataFrame:
        """Return the pages that failed to parse."""
        return self.batches.read_all(QUARANTINE)

    def _write_batch(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        records, rejected_pages = read_pages(batch)
        enriched = enrich(
            parse_raw_incidents(records),
            self.stations,
            keep=("page_id", "record_index"),
        )
        pending.write_all({ROWS: enriched, QUARANTINE: rejected_pages})

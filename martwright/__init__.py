"""Retail ETL and sales analytics on Spark: from raw extracts to a star schema and its reports."""

from martwright.plans.backfill import SalesHistory
from martwright.plans.retail import Retail
from martwright.session import build_session
from martwright.settings import Check, Settings, TableRules
from martwright.sinks.snapshots import SnapshotStore
from martwright.sources.extraction import RawFolder, SourceSystems
from martwright.sources.lake import LakeFolder

__all__ = [
    "Check",
    "LakeFolder",
    "RawFolder",
    "Retail",
    "SalesHistory",
    "Settings",
    "SnapshotStore",
    "SourceSystems",
    "TableRules",
    "build_session",
]

"""Spark reports, audits, loads and streaming jobs for investigative case records."""

from casework.session import build_session
from casework.sources.database import CaseDatabase, open_database
from casework.sources.snapshots import Snapshot

__all__ = ["CaseDatabase", "Snapshot", "build_session", "open_database"]

"""Builders for small test exports. All names, notes and records are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casework.model.exports import EXPORT_SCHEMAS

Record = dict[str, Any]


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-08-01."""
    return date(2024, 8, 1) + timedelta(days=offset)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2024-08-01 00:00."""
    return datetime(2024, 8, 1) + timedelta(hours=offset)


def add_file(export_dir: Path | str, table: str, rows: Sequence[Record]) -> None:
    """Append one Parquet file to an exported table. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(EXPORT_SCHEMAS[table]))
    table_dir = Path(export_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_exports(export_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write all fifteen export tables. Those missing from ``tables`` are written empty."""
    assert tables.keys() <= EXPORT_SCHEMAS.keys()
    for table in EXPORT_SCHEMAS:
        add_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def department(did: int, **overrides: Any) -> Record:
    return {"did": did, "dname": f"Unit {did}"} | overrides


def judge(judge_id: int, **overrides: Any) -> Record:
    return {
        "judge_id": judge_id,
        "jname": f"Judge {judge_id}",
        "jrole": "Justice",
    } | overrides


def person(personnel_id: int, **overrides: Any) -> Record:
    defaults = {"p_name": f"Person {personnel_id}", "start_date": day(-900), "did": 1}
    return {"personnel_id": personnel_id} | defaults | overrides


def case(case_id: int, **overrides: Any) -> Record:
    """Build a case record. Its status is Open unless the dates are overridden."""
    return {"case_id": case_id, "open_date": day(0), "investigation_tid": 1} | overrides


def warrant(warrant_id: int, case_id: int, **overrides: Any) -> Record:
    defaults = {"warrant_type": "Search", "issue_date": day(0), "exp_date": day(30)}
    return {"warrant_id": warrant_id, "case_id": case_id} | defaults | overrides


def event(case_event_id: int, case_id: int, **overrides: Any) -> Record:
    defaults = {"event_type": "search", "event_date": day(0)}
    return {"case_event_id": case_event_id, "case_id": case_id} | defaults | overrides


def item(evidence_id: int, case_id: int, **overrides: Any) -> Record:
    defaults = {"evidence_type": "weapon", "collection_date": day(0)}
    return {"evidence_id": evidence_id, "case_id": case_id} | defaults | overrides


def analysis(
    analysis_id: int, evidence_id: int, case_id: int, **overrides: Any
) -> Record:
    ids = {"analysis_id": analysis_id, "evidence_id": evidence_id, "case_id": case_id}
    return ids | {"analysis_date": day(1), "personnel_id": 1} | overrides


def transfer(
    custody_id: int, evidence_id: int | None, case_id: int | None, **overrides: Any
) -> Record:
    ids = {"custody_id": custody_id, "evidence_id": evidence_id, "case_id": case_id}
    defaults = {
        "custody_timestamp": "09:00:00",
        "transfer_reason": "stored",
        "scanned_at": hour(9),
    }
    return ids | defaults | overrides


def link(link_type: str, personnel_id: int, **ids: int | None) -> Record:
    return {"link_type": link_type, "personnel_id": personnel_id} | ids


def intake(row_id: int, batch_id: int, table_name: str, **values: Any) -> Record:
    """Build an intake row. Values that are not top-level feed columns become row_fields entries."""
    feed_columns = {
        "sent_at",
        "case_id",
        "evidence_id",
        "personnel_id",
        "did",
        "row_fields",
    }
    entries = [
        {"name": name, "value": value}
        for name, value in values.items()
        if name not in feed_columns
    ]
    defaults = {
        "row_id": row_id,
        "batch_id": batch_id,
        "table_name": table_name,
        "sent_at": hour(0),
    }
    return (
        defaults
        | {"row_fields": entries}
        | {name: values[name] for name in feed_columns & values.keys()}
    )


def change_request(change_id: int, change_type: str, **overrides: Any) -> Record:
    """Build a change request. By default, requested_at increases with ``change_id``."""
    defaults = {
        "change_id": change_id,
        "change_type": change_type,
        "requested_at": hour(change_id),
    }
    return defaults | overrides

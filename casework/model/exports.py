"""Export schemas for the case records: ten stored tables and five feeds of pending changes.

Exports are denormalized and unvalidated. They combine several relations into one table and contain
duplicates, orphaned rows and constraint violations. The only assumptions are that the first column
identifies a row (``staff_link`` has no id), rows with the same id are exact duplicates, and
required columns are not null.
"""

from datetime import date

# The as-of date of the exports, and the default for every job that needs the current date.
EXPORT_DATE = date(2025, 6, 30)

# The start of the date range covered by the records.
RECORDS_START = date(2022, 1, 1)

TABLE_SCHEMAS = {
    "department": "did bigint, dname string, budget int",
    "judge": "judge_id bigint, jname string, jrole string, contact_info array<string>",
    "personnel": (
        "personnel_id bigint, p_name string, p_role string, start_date date, end_date date, "
        "clearance_lvl int, did bigint, handler_id bigint, analyst_id bigint, staff_id bigint, "
        "oversee_did bigint, contact_info array<string>"
    ),
    "case_record": (
        "case_id bigint, open_date date, close_date date, investigation_tid bigint, "
        "crime_types array<string>"
    ),
    "warrant": (
        "warrant_id bigint, warrant_type string, issue_date date, exp_date date, case_id bigint"
    ),
    "case_event": (
        "case_event_id bigint, event_type string, event_date date, notes string, case_id bigint"
    ),
    "evidence_items": (
        "evidence_id bigint, case_id bigint, storage_loct string, evidence_type string, "
        "collection_date date"
    ),
    "lab_analysis": (
        "analysis_id bigint, findings string, technique_used string, analysis_date date, "
        "personnel_id bigint, case_id bigint, evidence_id bigint"
    ),
    "chain_of_custody": (
        "custody_id bigint, custody_timestamp string, transfer_reason string, case_id bigint, "
        "evidence_id bigint, scanned_at timestamp_ntz"
    ),
    "staff_link": (
        "personnel_id bigint, link_type string, case_id bigint, case_event_id bigint, "
        "custody_id bigint, warrant_id bigint, judge_id bigint"
    ),
}

FEED_SCHEMAS = {
    "intake_rows": (
        "row_id bigint, batch_id bigint, sent_at timestamp_ntz, table_name string, "
        "case_id bigint, evidence_id bigint, personnel_id bigint, did bigint, "
        "row_fields array<struct<name: string, value: string>>"
    ),
    "change_requests": (
        "change_id bigint, requested_at timestamp_ntz, change_type string, case_id bigint, "
        "evidence_id bigint, personnel_id bigint, did bigint, new_case_id bigint, "
        "new_personnel_id bigint, open_date date, close_date date, investigation_tid bigint"
    ),
    "link_inserts": (
        "row_id bigint, batch_id bigint, sent_at timestamp_ntz, table_name string, "
        "personnel_id bigint, case_id bigint, case_event_id bigint, custody_id bigint, "
        "warrant_id bigint, judge_id bigint, contact string"
    ),
    "row_deletions": (
        "request_id bigint, requested_at timestamp_ntz, table_name string, did bigint, "
        "judge_id bigint, personnel_id bigint, case_id bigint, warrant_id bigint, "
        "case_event_id bigint, evidence_id bigint, analysis_id bigint, custody_id bigint, "
        "label string, contact string"
    ),
    "key_changes": (
        "request_id bigint, requested_at timestamp_ntz, table_name string, did bigint, "
        "judge_id bigint, warrant_id bigint, case_event_id bigint, evidence_id bigint, "
        "custody_id bigint, new_did bigint, new_judge_id bigint, new_warrant_id bigint, "
        "new_case_event_id bigint, new_evidence_id bigint, new_custody_id bigint"
    ),
}

EXPORT_SCHEMAS = TABLE_SCHEMAS | FEED_SCHEMAS

# Relations exported as array columns: relation -> (parent table, array column).
ARRAY_RELATIONS = {
    "crime_type": ("case_record", "crime_types"),
    "contact_info": ("personnel", "contact_info"),
    "jcontact_info": ("judge", "contact_info"),
}

# Specialized roles: relation -> the personnel column that is non-null for holders of the role.
ROLE_ID_COLUMNS = {
    "detectives": "handler_id",
    "forensic_analyst": "analyst_id",
    "administrative_staff": "staff_id",
}

# Relations exported in staff_link, with the relation name as link_type.
LINK_RELATIONS = ("handle", "participate", "part_of", "handled_by")

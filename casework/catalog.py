"""Registry of jobs by name. Each job takes a session and a source, and returns a DataFrame."""

from casework.analytics import (
    cases,
    custody,
    estimates,
    evidence,
    history,
    monthly,
    networks,
    staffing,
    views,
    warrants,
)
from casework.learning import anomalies, closure, handlers, technique
from casework.plans import (
    archive,
    build,
    change_feed,
    deletes,
    evidence_files,
    loads,
    renumbering,
    repair,
    reporting,
    roles,
    row_deletions,
    screening,
    stored_views,
    updates,
)
from casework.quality import consistency, constraints, guards, intake
from casework.streaming import activity, admissions, case_changes, transfers

JOBS = {
    job.__name__: job
    for job in (
        # Reports
        *reporting.BASIC_REPORTS,
        *reporting.ADVANCED_REPORTS,
        cases.case_status,
        cases.case_dossier,
        history.case_status_history,
        warrants.judge_warrant_workload,
        warrants.evidence_warrant_coverage,
        evidence.bio_evidence_tested,
        evidence.lab_backlog_by_month,
        custody.custody_health_by_type,
        custody.current_custody,
        custody.custody_chain_breaks,
        custody.department_handovers,
        staffing.department_open_caseload,
        views.case_summary,
        views.open_case_summary,
        views.personnel_activity,
        views.busy_personnel,
        views.evidence_custody_hist,
        views.evidence_history,
        monthly.monthly_report,
        networks.linked_case_groups,
        networks.staff_exposure_hops,
        estimates.approx_closure_percentiles,
        estimates.approx_department_reach,
        estimates.approx_heavy_handlers,
        reporting.run_basic_reports,
        reporting.run_advanced_reports,
        reporting.monthly_report_backfill,
        # Data quality checks
        constraints.check_primary_key,
        constraints.check_stored_nulls,
        constraints.check_unique,
        constraints.check_allowed_values,
        constraints.check_ranges,
        constraints.check_lengths,
        constraints.check_foreign_keys,
        constraints.audit_role_exclusivity,
        consistency.case_mismatch_audit,
        consistency.work_outside_employment,
        intake.check_not_null,
        intake.check_types,
        guards.guard_warrant_case_open,
        screening.validate_intake,
        screening.integrity_audit,
        # Loads, updates and deletes
        build.build_case_database,
        repair.quarantine_orphans,
        loads.load_all_relations,
        loads.load_all_batches,
        loads.load_guarded_batches,
        loads.load_link_batches,
        loads.load_cases,
        loads.load_personnel,
        loads.load_warrants,
        loads.load_custody_transfers,
        loads.load_lab_analyses,
        roles.guard_role_exclusivity,
        updates.budget_raise,
        updates.merge_case_changes,
        deletes.restrict_delete,
        deletes.cascade_delete_cases,
        deletes.cascade_delete_evidence,
        deletes.cascade_delete_personnel,
        deletes.delete_departments,
        row_deletions.cascade_delete_rows,
        renumbering.cascade_update_cases,
        renumbering.cascade_update_personnel,
        renumbering.cascade_update_keys,
        change_feed.apply_change_feed,
        stored_views.refresh_views,
        archive.archive_closed_cases,
        evidence_files.publish_evidence_files,
        # Streaming jobs
        admissions.stream_warrant_admission,
        admissions.stream_role_conflicts,
        case_changes.stream_case_changes,
        transfers.stream_custody_chain_status,
        transfers.stream_daily_transfers,
        transfers.stream_unhandled_transfers,
        activity.stream_monthly_activity,
        # Machine learning models
        closure.predict_closure_days,
        technique.infer_missing_technique,
        anomalies.unusual_custody_chains,
        handlers.recommend_case_handlers,
    )
}

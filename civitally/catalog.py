"""Registry of batch and streaming jobs, keyed by name."""

from civitally.models import approvals, forecast, resets, routing, themes, zones
from civitally.plans import (
    addresses,
    audits,
    caseload,
    details,
    effects,
    events,
    hearings,
    historic,
    inspections,
    judgments,
    maps,
    measures,
    quality,
    release,
    reports,
    revisions,
)
from civitally.streaming import measures as live_measures
from civitally.streaming import tables as live_tables

BATCH_JOBS = {
    job.__name__: job
    for job in (
        measures.avg_days_to_first_inspection,
        measures.inspections_total,
        measures.initial_hearings,
        measures.resets_insufficient_notice,
        measures.resets_not_reinspected,
        measures.units_demolished,
        measures.properties_in_compliance,
        measures.avg_days_to_approve,
        reports.code_enforcement_report,
        reports.citywide_measures,
        reports.citywide_measures_resume,
        reports.first_inspection_backfill,
        release.release,
        release.plain_file_release,
        details.first_inspections,
        details.inspection_activity,
        details.hearing_history,
        details.staff_permits,
        details.staff_permits_export,
        revisions.case_events_upsert,
        revisions.hearing_history_refresh,
        revisions.hearing_measure_restatement,
        revisions.event_status_versions,
        quality.source_integrity_audit,
        quality.timestamp_audit,
        quality.double_entered_events,
        quality.case_details_drift,
        audits.case_exclusion_audit,
        audits.permit_exclusion_audit,
        audits.ledger_reconciliation,
        audits.judgment_wording_audit,
        audits.test_record_impact,
        audits.measure_fault_impact,
        inspections.first_and_latest_inspection,
        inspections.inspections_total_corrected,
        inspections.inspection_backlog,
        inspections.rolling_inspection_turnaround,
        inspections.reinspection_intervals,
        inspections.approx_inspection_quantiles,
        hearings.hearing_trends,
        hearings.hearing_wait_percentiles,
        hearings.hearing_docket_load,
        hearings.inspection_before_hearing,
        hearings.notice_effectiveness,
        hearings.hearing_audit_sample,
        judgments.hearing_reset_percent,
        judgments.reset_streaks,
        judgments.judgment_transitions,
        judgments.expected_further_hearings,
        judgments.compliant_cases_distinct,
        judgments.penalty_follow_through,
        caseload.case_milestones,
        caseload.filing_cohort_funnel,
        caseload.district_scorecard,
        caseload.open_case_aging,
        caseload.filing_surges,
        caseload.time_to_compliance,
        events.previous_case_event,
        events.event_volume_by_period,
        events.approx_active_cases,
        events.approx_busiest_cases,
        events.case_process_variants,
        events.event_lineage,
        historic.permit_review_routes,
        historic.approval_days_by_type,
        historic.permit_backlog,
        historic.voluntary_compliance_share,
        addresses.repeat_addresses,
        addresses.duplicate_complaints,
        addresses.demolition_case_match,
        addresses.compliance_relapse,
        addresses.property_identity,
        maps.hearing_hotspots,
        maps.nearby_open_cases,
        maps.fill_missing_districts,
        maps.blight_clusters,
        effects.turnaround_change_drivers,
        effects.demolition_spillover,
        resets.hearing_reset_risk,
        approvals.permit_days_estimate,
        forecast.inspection_volume_forecast,
        routing.complaint_routing,
        zones.inspection_zones,
        themes.complaint_topics,
    )
}

# Maps each job name to its function and the tables it reads as streams.
STREAMING_JOBS = {
    "turnaround": (live_measures.live_turnaround, ["inspections"]),
    "first_hearings": (live_measures.live_first_hearings, ["case_events"]),
    "compliance": (live_measures.live_compliance, ["case_events"]),
    "demolitions": (live_measures.live_demolitions, ["demolitions"]),
    "events": (live_tables.live_events, ["case_event_changes"]),
    "overdue_inspections": (
        live_tables.live_overdue_inspections,
        ["cases", "inspections"],
    ),
    "inspection_pairs": (
        live_tables.live_inspection_pairs,
        ["inspections", "case_events"],
    ),
}

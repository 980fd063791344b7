"""Tests for case, inspection and location jobs against hand-calculated results."""

from datetime import date, timedelta

from civitally.plans import addresses, audits, caseload, effects, inspections, maps
from tests.town import assert_rows


def test_survival_counts_cases_as_at_risk_until_run_date(run):
    cases = "filed_at;2015-01-01;2015-01-01;2015-01-01;2016-03-10;2009-12-31"
    events = """
        case_id,event_at,status
        1,2014-12-31,Abated;1,2015-01-06,Abated
        2,2015-01-11,Complied;3,2016-03-16,Complied
    """
    df = run(caseload.time_to_compliance, cases=cases, case_events=events)
    assert_rows(df, ",5,1,4,0.75;,10,1,2,0.375")


def test_duplicates_chain_across_14_day_gaps_within_division(run):
    cases = """
        location,filed_at,division_id
        1 Elm,2015-01-01 23:59,3;1  ELM,2015-01-15,3; 1 elm,2015-01-29,3
        1 Elm,2015-02-13,3;1 Elm,2015-01-02,4;1 Elm,,3
    """
    df = run(addresses.duplicate_complaints, cases=cases)
    assert_rows(df, "1,1 elm,1,3,0;2,1 elm,1,3,14;3,1 elm,1,3,28")


def test_relapse_counts_cases_filed_one_day_to_one_year_after_compliance(run):
    cases = """
        location,filed_at
        1 Elm,2014-01-01;2 Elm,2014-01-01;3 Elm,2015-01-01
        1 Elm,2015-02-01;2 Elm,2014-02-01;2 Elm,2015-02-02
    """
    events = "case_id,event_at,status;1,2014-02-01,Abated;2,2014-02-01,Abated;3,2015-03-17,Abated"
    assert_rows(
        run(addresses.compliance_relapse, cases=cases, case_events=events),
        "2014 Q1,2,1",
    )


def test_repeat_addresses_break_ties_alphabetically(run):
    cases = "location,is_closed;B St,true;b  st,;A St,false;a st,false;C St,false"
    assert_rows(
        run(addresses.repeat_addresses, cases=cases), ",1,a st,2,2,,;,2,b st,2,0,,"
    )


def test_demolition_matches_latest_case_filed_on_or_before_start_date(run):
    df = run(
        addresses.demolition_case_match,
        cases="location,filed_at;1 Elm,2015-01-05 18:00;1 Elm,2015-01-05 18:00;1 Elm,2015-01-06",
        demolitions="address,demolition_start;1 ELM,2015-01-05;1 Elm,2015-01-05 x;2 Elm,2015-01-05",
    )
    assert_rows(df, "1 elm,2015-01-05,2,2,0;2 elm,2015-01-05,0,,")


def test_property_identity_links_by_address_or_coordinates_ignoring_failed_geocodes(
    run,
):
    cases = "location,x,y;1 Elm,5,5;1 elm,9,9;Corner lot,9,9;2 Oak,0,0;3 Oak,0,0"
    assert_rows(
        run(addresses.property_identity, cases=cases), "1,1,3;2,1,3;3,1,3;4,4,1;5,5,1"
    )


def test_spillover_includes_boundaries_and_excludes_demolition_site(run):
    cases = """
        location,x,y,filed_at
        1 Elm,1000,1000,2014-06-01;1 Elm,1100,1000,2015-02-01
        ,1150,1200,2014-01-01;2 Elm,1000,1000,2013-12-31;2 Elm,1000,1000,2015-01-01
        3 Elm,1251,1000,2014-12-31;4 Elm,1750,1000,2016-01-01;4 Elm,1750,1000,2015-01-02
        5 Elm,1751,1000,2015-01-02
    """
    demolitions = "address,demolition_start;1 Elm,2015-01-01"
    df = run(effects.demolition_spillover, cases=cases, demolitions=demolitions)
    assert_rows(df, "1 elm,2015-01-01,1,1,0,1,2,2,True")


def test_spillover_skips_nulls_and_keeps_duplicate_cases(run):
    cases = """
        case_id,location,x,y,filed_at
        1,1 Elm,10,10,2014-06-01;1,1 Elm,10,10,2014-06-01
        2,,20,10,2014-07-01;2,,20,10,2014-07-01;, ,500,10,2015-02-01
        3,2 Elm,,10,2014-07-01;4,3 Elm,10,10,
    """
    demolitions = """
        address,demolition_start
        1 Elm,2015-01-01;1 Elm,2015-01-01;1 Elm,;,2015-01-01;2 Elm,2015-01-01;3 Elm,2015-01-01
    """
    df = run(effects.demolition_spillover, cases=cases, demolitions=demolitions)
    assert_rows(df, "1 elm,2015-01-01,1,2,0,0,1,,True;1 elm,2015-01-01,1,2,0,0,1,,True")


def test_spillover_includes_outer_boundary_for_any_site_location_and_date(run):
    cases = ["location,x,y,filed_at"]
    demolitions = ["address,demolition_start"]
    boundary_offsets = [
        (750, 0),
        (-750, 0),
        (0, 750),
        (0, -750),
        (450, 600),
        (-450, -600),
    ]
    for site_index in range(40):
        x, y = 800 + 1_900 * site_index, 800 + 2_300 * site_index
        demolition_date = date(1960, 1, 1) + timedelta(500 * site_index)
        demolitions.append(f"{site_index} Elm,{demolition_date}")
        cases.append(f"{site_index} Elm,{x},{y},{demolition_date}")
        cases += [
            f"{address},{x + dx},{y + dy},{demolition_date + timedelta(day_offset)}"
            for address in (f"{site_index} Elm", "1 Oak")
            for dx, dy in [*boundary_offsets, (751, 0)]
            for day_offset in (-366, -365, 365, 366)
        ]
    tables = {"cases": ";".join(cases), "demolitions": ";".join(demolitions)}
    df = run(effects.demolition_spillover, **tables)
    counts = df.groupBy(
        "near_before", "near_after", "ring_before", "ring_after"
    ).count()
    assert_rows(counts, "0,0,6,6,40")


def test_block_exactly_at_threshold_is_hotspot(run):
    df = run(
        maps.hearing_hotspots, cases="x,y;499,1;1000,1", case_events="case_id;1;1;1;2"
    )
    assert_rows(df, "0,0,3,1,3,True;2,0,1,1,1,False")


def test_cluster_radius_is_inclusive(run):
    df = run(maps.blight_clusters, cases="x,y;1,1;1,1;1,1;1,1;1,1;201,1;401,1;602,1")
    assert_rows(df.where("case_id >= 5"), "5,core,1;6,core,1;7,edge,1;8,alone,")


PROGRESS_TABLES = {
    "cases": "filed_at,council_district;2015-10-01,A;2015-10-01,A;2015-12-31,",
    "inspections": "case_id,inspected_at;1,2015-10-31;1,2015-11-20;2,2015-11-01",
    "case_events": "event_at,status;2015-12-01,Guilty;2015-12-01,Reset;2016-01-05,Abated;,Abated",
}


def test_milestones_ignore_undated_events(run):
    expected = """
        1,2015-10-01,2015-10-31,2015-12-01,2016-01-05,2,3,complied
        2,2015-10-01,2015-11-01,,,1,0,inspected
        3,2015-12-31,,,,0,0,filed
    """
    assert_rows(run(caseload.case_milestones, **PROGRESS_TABLES), expected)


def test_funnel_includes_only_elapsed_horizons(run):
    df = run(caseload.filing_cohort_funnel, **PROGRESS_TABLES)
    assert_rows(df, "2015 Q4,30,3,1,0,0;2015 Q4,90,2,2,1,0")


def test_scorecard_counts_tied_first_hearings_and_excludes_undated(run):
    df = run(caseload.district_scorecard, **PROGRESS_TABLES)
    assert_rows(df, "A,2015 Q4,2,30.5,2,0;A,2016 Q1,0,,0,1")


def test_backlog_clears_case_on_first_inspection_date(run):
    df = run(inspections.inspection_backlog, **PROGRESS_TABLES).where(
        "arrived + cleared > 0"
    )
    assert_rows(
        df, "A,2015-10-01,2,0,2;A,2015-10-31,0,1,1;A,2015-11-01,0,1,0;,2015-12-31,1,0,1"
    )


def test_rolling_turnaround_uses_90_day_window(run):
    df = run(inspections.rolling_inspection_turnaround, **PROGRESS_TABLES)
    expected = "2016-01-28,2,30.5,0.5;2016-01-29,1,31,0;2016-01-30,0,,"
    assert_rows(df.where("report_date BETWEEN '2016-01-28' AND '2016-01-30'"), expected)


def test_case_stalls_after_180_days_without_an_event(run):
    cases = "filed_at;2016-02-14;2016-02-13;2015-01-01;2015-01-01;2016-03-16"
    events = "case_id,event_at;3,2015-09-17;4,2015-09-16 23:59;4,2016-03-16"
    df = run(caseload.open_case_aging, cases=cases, case_events=events)
    assert_rows(df, ",0-30,1,0,30;,31-90,1,0,31;,over 365,2,1,439")


def test_surge_requires_five_filings_in_iso_week(run):
    filing_dates = ["2015-06-01"] * 4 + ["2015-06-07"] + ["2015-06-08"] * 4
    df = run(caseload.filing_surges, cases=";".join(["filed_at", *filing_dates]))
    assert_rows(df.where("filed > 0"), ",2015-06-01,5,0,True;,2015-06-08,4,0,False")


def test_same_day_inspections_are_not_reinspections(run):
    csv = "inspected_at;1900-01-01;2015-01-01 09:00;2015-01-01 15:00;2015-01-11;2015-02-10;-"
    assert_rows(
        run(inspections.reinspection_intervals, inspections=csv), ",2015 Q1,2,10,30"
    )


def test_first_and_latest_inspection_break_ties_by_id(run):
    csv = "inspected_at;2015-01-01;2015-01-01;-"
    df = run(
        inspections.first_and_latest_inspection, cases="case_id;1;2", inspections=csv
    )
    assert_rows(df.drop("first_at", "latest_at"), "1,2,1,2;2,0,,")


INSPECTION_COUNT_TABLES = {
    "inspections": "inspected_at;2015-01-05;2015-02-05;2015-02-06",
    "case_events": "event_type_id,spawn_id,spawn_type;1,1,1;1,1,1;1,2,1;1,3,2",
    "monthly_ledgers": """
        ledger,ledger_month,amount
        demolition_inspections,2015-01-01,4;demolition_inspections,2015-01-20,-1
        demolition_inspections,2015-04-01,
    """,
}


def test_corrected_total_deduplicates_inspections_and_keeps_all_months(run):
    df = run(inspections.inspections_total_corrected, **INSPECTION_COUNT_TABLES)
    assert_rows(df, "2015 Q1,2,3,5;2015 Q2,0,0,0")


def test_reconciliation_reports_duplicate_missing_and_blank_months(run):
    df = run(audits.ledger_reconciliation, **INSPECTION_COUNT_TABLES).drop("ledger")
    assert_rows(df, "2015-01-01,2,2,3;2015-02-01,1,0,;2015-04-01,0,1,")


def test_exclusion_audit_reports_first_matching_reason(spark, city):
    expected = """
        1,kept,2;2,kept,1;3,negative_age,2;4,test_record,1;5,no_description,1
        6,filed_too_early,1;7,deleted,1;8,other_division,1;9,kept,1;10,not_inspected,0
    """
    assert_rows(audits.case_exclusion_audit(spark, city), expected)

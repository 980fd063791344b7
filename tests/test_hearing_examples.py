"""Tests for hearing and judgment jobs against hand-calculated results."""

from civitally.plans import audits, hearings, judgments
from tests.town import assert_rows


def test_corrected_measures_deduplicate_cases_and_normalize_reset_statuses(run):
    events = """
        case_id,event_at,status
        1,2015-01-05 09:00,Guilty
        1,2015-01-05 09:00, reset: insufficient NOTICE
        1,,Guilty
        1,2015-02-05 09:00,In Compliance
        1,2015-04-05 09:00,In Compliance
        2,2015-02-06 09:00,Non-Compliant
    """
    ledger = (
        "ledger,ledger_month,amount;lien_waivers,2015-02-01,0;lien_waivers,2015-04-01,0"
    )
    df = run(
        audits.measure_fault_impact,
        cases="case_id;1;2",
        case_events=events,
        monthly_ledgers=ledger,
    )
    expected = """
        6-3,2015 Q1,3,2,-1;6-3,,1,,
        6-4,2015 Q1,0,1,1;6-4,,0,,
        6-5,2015 Q1,0,0,0;6-5,,0,,
        6-7,2015 Q1,2,1,-1;6-7,2015 Q2,1,0,-1
    """
    assert_rows(df, expected)


def test_penalty_window_includes_day_90_and_excludes_test_cases_and_placeholder_dates(
    run,
):
    events = """
        case_id,event_type_id,event_at
        1,3,2015-01-01;1,4,2015-04-01
        2,3,2015-01-01;2,4,2015-01-01;2,4,2015-04-02
        2,3,1900-01-01;2,3,2015-12-17
        3,3,2015-01-01
    """
    cases = "description;a;b;###test###"
    df = run(judgments.penalty_follow_through, cases=cases, case_events=events)
    assert_rows(df, "2015 Q1,2,1,90")


def test_hearing_matches_latest_strictly_earlier_notice(run):
    events = """
        event_type_id,event_at,status
        3,2015-01-01,Guilty;2,2015-01-01, Mailed
        3,2015-01-07,reset: insufficient notice;3,2015-01-07,Guilty
        3,2015-01-08,Guilty;3,2015-01-09,
        2,2015-02-01,;3,2015-03-01,Reset: Insufficient Notice
    """
    expected = "no notice,,1,0,0;mailed,0-6,2,1,50;mailed,7-13,1,0,0;unknown,28 or more,1,1,100"
    assert_rows(run(hearings.notice_effectiveness, case_events=events), expected)


def test_reset_streak_breaks_ties_by_id_and_ends_at_null_judgment(run):
    events = """
        event_at,status
        2015-01-01,Reset;2015-02-01, RESET: late;2015-02-01,Guilty
        2015-02-01,Reset;2015-03-01,
        2015-04-01,Reset;,Guilty;2015-05-01,reset
    """
    expected = "1,1,2,2015-01-01,2015-02-01,Guilty;6,1,2,2015-04-01,2015-05-01,"
    assert_rows(run(judgments.reset_streaks, case_events=events), expected)


def test_reset_percentages_exclude_only_null_judgments(run):
    events = """
        event_at,status
        2015-01-01, reset: insufficient notice;2015-01-01,Guilty;2015-01-01,
        2015-01-02,Reset: Not Re-Inspected;,
    """
    expected = "2015 Q1,True,3,2,50,0;2015 Q1,False,1,1,0,100;,True,1,0,,"
    assert_rows(run(judgments.hearing_reset_percent, case_events=events), expected)


def test_tied_hearings_share_their_predecessor(run):
    events = "event_at,status;2015-01-01,Reset;2015-01-11,Guilty;2015-01-11,;2015-01-12,GUILTY"
    expected = "reset,guilty,1,0.5,10;reset,unknown,1,0.5,10;unknown,guilty,1,1,1"
    assert_rows(run(judgments.judgment_transitions, case_events=events), expected)


def test_compliant_case_is_counted_once_at_first_non_negated_judgment(run):
    events = """
        case_id,event_at,status
        1,2015-01-01,Not Abated;1,2015-04-01,Abated;1,2015-07-01,Abated
        2,,Complied;2,2015-07-01,Complied
    """
    df = run(
        judgments.compliant_cases_distinct, cases="case_id;1;2", case_events=events
    )
    assert_rows(df, "2015 Q2,1,1;2015 Q3,1,2")


def test_trends_include_quarters_without_hearings(run):
    events = "case_id,event_at;1,2014-01-01;1,2014-01-01;2,2015-01-01;2,2015-04-01"
    df = run(hearings.hearing_trends, cases="council_district;A;A", case_events=events)
    expected = "A,2015 Q1,1,1,-50,1;A,2015 Q2,0,-1,,1"
    assert_rows(df.where("yearqtr IN ('2015 Q1', '2015 Q2')"), expected)


def test_wait_percentiles_are_not_interpolated(run):
    events = "event_at;2015-01-05;2015-01-06;2015-01-08;2015-01-17"
    df = run(
        hearings.hearing_wait_percentiles,
        cases="created_at;2015-01-01",
        case_events=events,
    )
    assert_rows(df, "2015 Q1,True,1,4,4,4,4;2015 Q1,False,3,4,2,9,9")


def test_peak_docket_load_breaks_ties_by_earliest_session(run):
    events = (
        "event_at;2015-01-12 09:00;2015-01-05 09:59;2015-01-05 10:00;2015-01-05 10:30;-"
    )
    expected = "2015,1,9,2,2,1,2015-01-05;2015,1,10,1,2,2,2015-01-05"
    assert_rows(run(hearings.hearing_docket_load, case_events=events), expected)


def test_recent_inspection_is_within_30_days_and_strictly_before_hearing(run):
    df = run(
        hearings.inspection_before_hearing,
        inspections="inspected_at;2015-01-01 09:00",
        case_events="event_at;2015-01-01 09:00;2015-01-31 23:59;2015-02-01 00:00",
    )
    assert_rows(df, "1,Guilty,,,0;2,Guilty,1,30,1;3,Guilty,1,31,0")


def test_wording_audit_reports_missed_resets_and_negations(run):
    events = """
        event_at,status
        2015-01-01,Non-Compliant;2015-02-01,Non-Compliant
        ,reset: not re-inspected;2015-03-01,
    """
    expected = """
        Non-Compliant,2,1,True,none,2015-01-01,2015-02-01
        reset: not re-inspected,1,1,False,missed,,
        ,1,1,False,none,2015-03-01,2015-03-01
    """
    assert_rows(run(audits.judgment_wording_audit, case_events=events), expected)


def test_marked_test_records_are_counted_unless_marker_ends_with_dollar_sign(run):
    df = run(
        audits.test_record_impact,
        cases="description;a ###test###;###TEST###$;-",
        inspections="case_id,inspected_at;1,2015-01-01;2,2015-01-01;3,2015-01-01",
        case_events="case_id,spawn_id,spawn_type;1,1,1;1,1,1;2,2,1;3,3,1",
    )
    assert_rows(df, "inspections,2015 Q1,2,2,1;hearings,,4,3,2")

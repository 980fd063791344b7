"""Synthetic city dataset of ten cases and ten permits. ``note`` describes what each row tests."""

from pathlib import Path

from tests.tables import write_tables

CASES = """
case_id,filed_at,created_at,division_id,is_closed,is_deleted,description,note
1,2015-01-01 23:59,2015-01-01 23:59,3,false,false,roof,two minutes count as one day
2,2015-01-10 08:00,2015-01-10 08:00,3,true,false,weeds,first two inspections do not qualify
3,2015-02-10 08:00,2015-02-10 08:00,3,,false,fence,negative age; null flag reads Closed
4,2015-01-05 08:00,2015-01-05 08:00,3,false,false,a ###test### b,test marker in lower case
5,2015-01-05 08:00,2015-01-05 08:00,3,false,false,,null description
6,2009-12-31 08:00,2009-12-31 08:00,3,false,false,old,filed before the start date
7,2015-01-05 08:00,2015-01-05 08:00,3,false,true,gone,deleted
8,2015-01-05 08:00,2015-01-05 08:00,1,false,false,other,other division
9,2015-07-10 08:00,2015-07-10 08:00,3,false,false,late,inspected on the run date
10,2015-01-05 08:00,2015-01-05 08:00,3,false,false,idle,no inspection and no details row
"""

INSPECTIONS = """
inspection_id,case_id,inspected_at,is_complete,is_deleted
1,1,2015-01-02 00:01,true,false
2,1,2015-02-03 10:00,true,false
3,2,2015-01-11 10:00,false,false
4,2,2015-01-12 10:00,true,true
5,2,2015-01-14 10:00,true,false
6,3,2015-02-09 10:00,true,false
7,3,2015-04-20 10:00,true,false
8,4,2015-01-06 10:00,true,false
9,5,2015-01-06 10:00,true,false
10,6,2010-01-04 10:00,true,false
11,7,2015-01-06 10:00,true,false
12,8,2015-01-06 10:00,true,false
13,9,2015-07-15 10:00,true,false
"""

EVENT_TYPES = """
event_type_id,category
1,1
2,3
"""

CASE_EVENTS = """
event_id,case_id,event_type_id,event_at,status,spawn_id,spawn_type,is_complete,is_deleted,note
1,1,1,2015-01-02 00:01,,1,1,true,false,not a hearing so never a predecessor
2,1,1,2015-01-02 00:01,,1,1,false,false,counts again although incomplete
3,1,1,2015-02-03 10:00,,2,1,true,false,month missing from the ledger
4,2,1,2015-01-14 10:00,,5,1,true,false,
5,2,1,2015-01-14 10:00,,5,2,true,false,other spawn type
6,3,1,2015-04-20 10:00,,7,1,true,false,
7,4,1,2015-01-06 10:00,,8,1,true,false,a test case slips into the count
8,5,1,2015-01-06 10:00,,9,1,true,false,a case without description does not
9,9,1,2015-07-15 10:00,,13,1,true,false,after midnight on the run date
20,1,2,2015-02-10 09:00,Reset: Insufficient Notice,,,true,false,
21,1,2,2015-04-10 09:00,Dismissed: Abated,,,true,false,a later hearing that complies
22,2,2,2015-03-05 09:00,Reset: Not Re-Inspected,,,true,false,tied with 23
23,2,2,2015-03-05 09:00,Guilty,,,true,false,tied with 22
24,2,2,2015-03-05 14:00,Non-Compliant,,,true,false,later that day; reads as compliance
25,3,2,2015-03-01 09:00,Guilty,,,true,true,deleted so not a predecessor
26,3,2,2015-04-02 09:00,,,,true,false,null judgment
27,4,2,2015-05-06 09:00,In COMPLIANCE,,,true,false,hearings keep test cases
28,10,2,2015-02-02 09:00,Guilty,,,true,false,no details row
29,5,2,2015-03-09 09:00,reset: insufficient notice,,,true,false,letter case matters
30,6,2,2015-03-10 09:00,Guilty,,,false,false,incomplete
31,9,2,2015-07-20 09:00,Reset: Not Re-Inspected,,,true,false,after the run date
32,1,2,,Guilty,,,true,false,null time is initial and never a predecessor
"""

CASE_DETAILS = """
case_id,first_inspection_at
1,2015-01-02 00:01
2,2015-01-14 10:00
3,
4,2015-01-06 10:00
5,2015-01-06 10:00
6,2010-01-04 10:00
9,2015-07-15 10:00
"""

DEMOLITIONS = """
units,demolition_start
2,2015-01-15 00:00:00
,2015-02-01 00:00:00
3,2015-03-31 23:59:59
,2015-04-01 00:00:00
4,
"""

PERMITS = """
permit_id,filed_at,is_deleted,description,note
1,2015-01-01 08:00,false,porch,two issue events so it counts twice
2,2015-01-01 08:00,false,paint,zero days; division in lower case
3,2015-01-01 08:00,false,door,its meeting and revision are deleted
4,2015-01-01 08:00,false,wall,has a meeting
5,2015-01-01 08:00,false,sign,returned for revision
6,2015-01-09 08:00,false,gate,issued before filing
7,2015-01-01 08:00,false,###TEST###,test marker
8,2015-01-01 08:00,false,shed,issue event incomplete
9,2015-01-01 08:00,false,deck,no issue date
10,2015-01-01 08:00,false,pool,other division
"""

PERMIT_DETAILS = """
permit_id,division,issued_at
1,HDLC,2015-01-03 09:00
2,hdlc,2015-01-01 09:00
3,HDLC,2015-01-06 09:00
4,HDLC,2015-01-06 09:00
5,HDLC,2015-01-06 09:00
6,HDLC,2015-01-06 09:00
7,HDLC,2015-01-06 09:00
8,HDLC,2015-01-06 09:00
9,HDLC,
10,OTHER,2015-01-06 09:00
"""

PERMIT_EVENTS = """
permit_id,event_name,is_complete,is_deleted
1,Permit Issued,true,false
1,Permit Issued,true,false
2,Permit Issued,true,false
3,Permit Issued,true,false
3,Returned for revision,true,true
4,Permit Issued,true,false
5,Permit Issued,true,false
5,Returned for revision,false,false
6,Permit Issued,true,false
7,Permit Issued,true,false
8,Permit Issued,false,false
9,Permit Issued,true,false
10,Permit Issued,true,false
"""

PERMIT_MEETINGS = """
permit_id,is_deleted,note
3,true,
4,false,
,false,a null key must not empty the result
"""

MONTHLY_LEDGERS = """
ledger,ledger_month,amount
demolition_inspections,2015-01-01,10
demolition_inspections,2015-03-01,20
demolition_inspections,2015-04-01,0
demolition_inspections,2015-07-01,7
lien_waivers,2015-01-01,5
lien_waivers,2015-03-01,2
lien_waivers,2015-04-01,0
"""

TABLES = {
    "cases": CASES,
    "inspections": INSPECTIONS,
    "event_types": EVENT_TYPES,
    "case_events": CASE_EVENTS,
    "case_details": CASE_DETAILS,
    "demolitions": DEMOLITIONS,
    "permits": PERMITS,
    "permit_details": PERMIT_DETAILS,
    "permit_events": PERMIT_EVENTS,
    "permit_meetings": PERMIT_MEETINGS,
    "monthly_ledgers": MONTHLY_LEDGERS,
}


def write(output_dir: Path) -> str:
    return write_tables(output_dir, TABLES)

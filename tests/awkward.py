"""Synthetic edge-case tables in which only the keys are guaranteed to be valid.

Values come from small pools of boundary cases, so ties, nulls and duplicates are common. The data
is skewed: one case, address, point, parent and permit each account for about a third of the rows.
The inconsistent spellings and the garbled text are deliberate.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from tests.tables import write_tables

EDGE_TIMES = [
    datetime(1900, 1, 1),
    datetime(2009, 12, 31, 23, 59, 59, 999999),
    datetime(2010, 1, 1),
    datetime(2014, 11, 2, 1, 30),
    datetime(2015, 3, 8, 2, 30, 0, 129999),
    datetime(2015, 9, 17),
    datetime(2016, 2, 14, 12),
    datetime(2016, 3, 15),
    datetime(2016, 3, 15, 0, 0, 0, 1),
    datetime(2016, 3, 16),
    datetime(2099, 12, 31),
]
DAY_OFFSETS = [0, 0, 1, 7, 8, 14, 15, 29, 30, 31, 32, 90, 91, 180, 181, 365, 366]
TIMES_OF_DAY = [time(0), time(0), time(9), time(9, 0, 0, 1), time(23, 59, 59, 999000)]
DESCRIPTIONS = [
    *[
        "roof fallen in, also weeds",
        "dumped tires\nby the alley",
        'says "urgent"',
        "需要翻译",
    ]
    * 4,
    *[
        "",
        "a ###test### b",
        "###TEST###$",
        "x ###Test###$",
        "###TEST###$\n",
        "##TEST##",
    ],
]
STATUSES = [
    *[
        "Guilty",
        "In Compliance",
        "Reset: Insufficient Notice",
        "Reset: Not Re-Inspected",
    ]
    * 2,
    *[
        "Dismissed: ABATED",
        "Non-Compliant",
        "Not Abated",
        "Unabated",
        "",
        " ",
        "unknown",
    ],
    *["reset: insufficient notice", " Reset: Not Re-Inspected ", "\tReset", "Mailed"],
]
EVENT_NAMES = [
    "Hearing",
    " hearing ",
    "INSPECTION",
    "Fine Assessed",
    "Été",
    "zone",
    "",
    " ",
]
PERMIT_EVENT_NAMES = [
    *["Permit Issued", "PERMIT ISSUED  ", "Fee Paid"] * 4,
    *[" Permit Issued", "Permit Issued\n", "returned for revision "],
]
TEXTS = ["", "NA", " NA", " 007 ", 'a "b", c', "scan\\", "two\r\nlines", "𝒳 é", "M"]
UNITS = [
    *["1", " 2 ", "-3", "+4", "999999999", "1000000000"],
    *["2.5", "two", "NA", " NA ", "", "7\n", "٣"],
]
DEMOLITION_STARTS = [
    *[
        "2015-01-15",
        "2015-03-31T23:59:59.000",
        "2012-02-29 x",
        "2016-03-15",
        "2099-12-31",
    ]
    * 2,
    *[
        "2015-02-30",
        "2015-1-5",
        " 2015-01-15",
        "2015",
        "NA",
        "",
        "pending",
        "0000-01-01",
    ],
]
BAD_COORDINATES = [0.0, -5.0, float("nan"), float("inf")]


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int, cases: int):
        super().__init__(seed)
        self.cases = cases

    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def pick(self, pool: list, null_rate: float = 0.05):
        return self.maybe(self.choice(pool), null_rate)

    def flag(self, probability: float) -> bool | None:
        return self.maybe(self.random() < probability, 0.03)

    def is_hot(self) -> bool:
        return self.random() < 1 / 3

    def key(self, num_rows: int) -> int | None:
        return self.maybe(1 if self.is_hot() else self.randint(-2, num_rows + 5))

    def moment(self) -> datetime | None:
        if self.random() < 0.2:
            return self.pick(EDGE_TIMES, 0.2)
        day = self.choice([date(2014, 6, 30), date(2015, 1, 15)])
        return datetime.combine(
            day + timedelta(self.choice(DAY_OFFSETS)), self.choice(TIMES_OF_DAY)
        )

    def address(self) -> str | None:
        number = 1 if self.is_hot() else self.randint(2, self.cases)
        spellings = [f"{number} Élm St", f" {number}  ÉLM ST ", f"{number} Elm St"]
        return self.pick([*spellings * 4, "", "  ", f"{number}\tElm St"])

    def point(self) -> dict:
        if self.is_hot():
            return {"x": 1000.0, "y": 1000.0}
        x, y = (self.randint(1, 50) * 50.0 for _ in "xy")
        return {
            "x": self.pick(BAD_COORDINATES) if self.random() < 0.1 else x,
            "y": self.maybe(y),
        }

    def case(self, case_id: int) -> dict:
        row = {
            "case_id": case_id,
            "case_number": self.maybe(f"C{self.randint(1, self.cases)}"),
            "location": self.address(),
            "description": self.pick(DESCRIPTIONS),
            "filed_at": self.moment(),
            "created_at": self.moment(),
            "division_id": self.pick([3, 3, 3, 3, 3, 3, 4, -1]),
            "is_closed": self.flag(0.3),
            "is_deleted": self.flag(0.05),
            **self.point(),
        }
        hot_overrides = {
            "division_id": 3,
            "is_deleted": False,
            "description": "sweeps " * 6000,
        }
        return row | hot_overrides if case_id == 1 else row

    def case_detail(self, case_id: int) -> dict:
        return {
            "case_id": case_id,
            "initial_inspection_at": self.moment(),
            "initial_inspection_status": self.pick(TEXTS),
            "first_inspection_at": self.maybe(self.moment(), 0.3),
            "council_district": self.pick(["A", "A", "B", "a", "A ", ""], 0.2),
        }

    def inspection(self, inspection_id: int) -> dict:
        return {
            "inspection_id": inspection_id,
            "case_id": self.key(self.cases),
            "inspected_at": self.moment(),
            "is_complete": self.flag(0.9),
            "is_deleted": self.flag(0.05),
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "case_id": self.key(self.cases),
            "event_type_id": self.pick([1, 2, 3, 3, 4, 4, 5, 99]),
            "event_name": self.pick(EVENT_NAMES),
            "event_at": self.moment(),
            "status": self.pick(STATUSES, 0.01),
            "spawn_id": self.choice(
                [event_id, event_id - 1, *[self.key(2 * self.cases)] * 8]
            ),
            "spawn_type": self.pick([1, 1, 2, 2, 2, 3]),
            "is_complete": self.flag(0.9),
            "is_deleted": self.flag(0.05),
        }

    def change(self, change_id: int) -> dict:
        return self.event(self.key(7 * self.cases) or 0) | {
            "change_id": change_id,
            "changed_at": datetime(2016, 4, self.randint(1, 9)),
            "change_op": self.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "status": self.pick(STATUSES[:3], 0.2),
        }

    def permit(self, permit_id: int) -> dict:
        return {
            "permit_id": permit_id,
            "num": self.maybe(permit_id),
            **{
                name: self.pick(TEXTS) for name in ("permit_number", "ref_code", "code")
            },
            "submittal_type": self.pick(TEXTS),
            "description": self.pick(DESCRIPTIONS),
            "filed_at": self.moment(),
            "expires_at": self.moment(),
            "is_closed": self.flag(0.5),
            "is_deleted": self.flag(0.05),
        }

    def permit_detail(self, permit_id: int) -> dict:
        return {
            "permit_id": permit_id,
            "division": self.pick(["HDLC", "HDLC", "hdlc", "HDLC  ", " HDLC", "bldg"]),
            "filing_date": self.moment(),
            "issued_at": self.moment(),
            "permit_type": self.pick(TEXTS),
        }

    def permit_step(self) -> dict:
        return {
            "permit_id": self.key(self.cases),
            "event_name": self.pick(PERMIT_EVENT_NAMES),
            "is_complete": self.flag(0.8),
            "is_deleted": self.flag(0.1),
        }

    def demolition(self) -> dict:
        return {
            "address": self.address(),
            "program": self.pick(TEXTS),
            "units": self.pick(UNITS),
            "demolition_start": self.pick(DEMOLITION_STARTS),
        }

    def ledger_line(self) -> dict:
        timestamp = self.moment()
        return {
            "ledger": self.choice(["demolition_inspections", "lien_waivers", "other"]),
            "ledger_month": timestamp and timestamp.date(),
            "amount": self.pick([0, -2, 17, 2**31 - 1]),
        }

    def closure(self, closure_id: int) -> dict:
        return {
            "closure_id": closure_id,
            "case_id": self.key(self.cases),
            "closed_at": self.moment(),
            "reason": self.pick(STATUSES),
            "is_deleted": self.flag(0.1),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))


def write(output_dir: Path, cases: int = 500, seed: int = 1) -> str:
    """Write all input tables, with row counts proportional to ``cases``."""
    gen = _EdgeCaseGenerator(seed, cases)

    def sample_ids(count: int, fraction: float = 1.0) -> list[int]:
        shuffled = gen.sample(range(-1, count - 1), count)
        return [key for key in shuffled if key == 1 or gen.random() < fraction]

    categories = enumerate([1, 2, 3, 3, None] if cases else [], start=1)
    divisions = [(3, " HDLC"), (4, "hdlc "), (-1, "HDLC")] if cases else []
    tables = {
        "cases": [gen.case(key) for key in sample_ids(cases)],
        "case_details": [gen.case_detail(key) for key in sample_ids(cases, 0.9)],
        "inspections": [gen.inspection(key) for key in sample_ids(2 * cases)],
        "case_events": [gen.event(key) for key in sample_ids(6 * cases)],
        "case_event_changes": gen.with_copies(
            [gen.change(key) for key in sample_ids(2 * cases)]
        ),
        "event_types": [
            {"event_type_id": key, "category": value} for key, value in categories
        ],
        "permits": [gen.permit(key) for key in sample_ids(cases)],
        "permit_details": [gen.permit_detail(key) for key in sample_ids(cases, 0.9)],
        "permit_events": [gen.permit_step() for _ in range(4 * cases)],
        "permit_meetings": [gen.permit_step() for _ in range(cases // 5)],
        "demolitions": gen.with_copies([gen.demolition() for _ in range(cases)]),
        "monthly_ledgers": gen.with_copies(
            [gen.ledger_line() for _ in range(cases // 10)]
        ),
        "case_closures": [gen.closure(key) for key in sample_ids(3 * cases)],
        "divisions": [{"division_id": key, "code": code} for key, code in divisions],
    }
    return write_tables(output_dir, tables)

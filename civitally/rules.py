"""Business rules: the dates, codes and text patterns that determine which records are counted."""

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Configuration shared by every job.

    The defaults reproduce the departments' published figures, including known defects, so that
    new quarters stay comparable with earlier ones. The flags at the end correct those defects.
    The default run date is fixed for reproducibility; scheduled runs pass their own.
    """

    start_date: date = date(2010, 1, 1)
    run_date: date = date(2016, 3, 15)

    # Codes used by the case-management database.
    enforcement_division: int = 3
    historic_division: str = "HDLC"
    notice_category: int = 2
    hearing_category: int = 3
    penalty_category: int = 4
    spawned_by_inspection: int = 1
    spawned_by_event: int = 2

    # Text used to match judgments and permit events.
    notice_reset: str = "Reset: Insufficient Notice"
    reinspection_reset: str = "Reset: Not Re-Inspected"
    compliance_words: tuple[str, ...] = ("compli", "abate")
    negation_words: tuple[str, ...] = ("non", "not ", "unabate")
    permit_issued: str = "Permit Issued"
    permit_returned: str = "Returned for revision"

    # LIKE patterns that identify test records by description; None disables the filter. The
    # activity pattern ends in a literal "$" and therefore fails to match most test records.
    test_pattern: str = "%###TEST###%"
    activity_test_pattern: str | None = "%###TEST###$"
    hearing_test_pattern: str | None = None

    # Count each inspection or permit once instead of once per event.
    count_once: bool = False
    # Count each case once instead of once per tied initial hearing or compliance judgment.
    count_cases_once: bool = False
    # Ignore case and padding when matching the two reset statuses.
    loose_reset_wording: bool = False
    # Keep months that appear only in the database or only in the ledger.
    keep_unmatched_months: bool = False
    # Ignore null judgments, which would otherwise make a whole quarter's reset count null.
    skip_missing_judgments: bool = False
    # Do not count negated judgments such as "Non-Compliant" as compliance.
    exclude_negations: bool = False
    # Add the percentage that the titles of the two reset measures refer to.
    with_percent: bool = False

    def mended(self) -> "Rules":
        """Return a copy of these rules with every known counting defect corrected."""
        return replace(
            self,
            activity_test_pattern=self.test_pattern,
            hearing_test_pattern=self.test_pattern,
            count_once=True,
            count_cases_once=True,
            loose_reset_wording=True,
            keep_unmatched_months=True,
            skip_missing_judgments=True,
            exclude_negations=True,
        )

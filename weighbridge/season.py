"""Reporting calendar constants. Jobs use these as default arguments and never derive the year from the system clock."""

from datetime import date

REPORTING_YEAR = 2025
RUN_DATE = date(2026, 7, 1)

# (month, day) in the year following the reporting year.
VALIDATION_CHECK_DATES = {"april": (4, 1), "may": (5, 1), "june": (6, 1)}
GO_LIVE_MONTH_DAY = (5, 20)


def get_validation_year(run_date: date) -> int:
    """Return the last full calendar year before ``run_date``."""
    return run_date.year - 1

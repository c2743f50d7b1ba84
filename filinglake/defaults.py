"""Default values of the job parameters."""

from datetime import date

# Use a fixed date instead of the current date so that reruns are reproducible.
AS_OF = date(2025, 1, 1)
LOOKBACK_YEARS = 5

# Maximum deviation, in percent, at which a check still passes.
BALANCE_TOLERANCE_PCT = 1.0
CASH_TOLERANCE_PCT = 1.0
REVENUE_TOLERANCE_PCT = 3.0

# SEC EDGAR's per-client rate limit.
REQUESTS_PER_SECOND = 10.0

# Annual and quarterly report forms, with their amendments.
PERIODIC_FORMS = ("10-K", "10-K/A", "10-Q", "10-Q/A")
ANNUAL_FORMS = ("10-K", "10-K/A")

# Keywords that identify each type of revenue table, strongest match first.
TABLE_KEYWORDS = {
    "segment": ("segment information", "operating segments", "reportable segments"),
    "geographic": (
        "geographic information",
        "geographic revenue",
        "revenue by geographic",
        "revenue by region",
    ),
}

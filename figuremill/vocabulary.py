"""Allowed values for the warehouse's categorical columns."""

# The metrics that are tracked.
METRICS = (
    "recognized_revenue",
    "arr",
    "gross_margin",
    "ebitda",
    "net_dollar_retention",
    "logo_churn",
    "cash_balance",
    "monthly_net_burn",
    "headcount",
)

# Verification tiers, strongest first: how well a report's own tables confirm an extracted figure.
PAIR, VALUE_ONLY, UNVERIFIED = TIERS = ("pair", "value_only", "none")

# The source of a figure, in order of precedence.
OWN_REPORT, PRIOR_COLUMN, SNAPSHOT = PROVENANCES = (
    "own_report",
    "prior_column",
    "snapshot",
)

# Units of parsed values. Monetary amounts are stored in millions.
MONEY, PERCENT, COUNT, BASIS_POINTS, RATIO = UNITS = (
    "currency_m",
    "pct",
    "count",
    "bps",
    "ratio_x",
)

# Types of document-level notes that a classifier can emit.
ENTITY_NOTES, DEFINITION_NOTES = NOTE_TYPES = ("entity_notes", "definition_notes")

# Placeholder for a currency or period that could not be determined.
UNKNOWN = "unknown"

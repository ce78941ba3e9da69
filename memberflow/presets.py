"""Business vocabulary of the membership exports.

These values must match the exports and the labelling rules exactly, so they
are stated here once and passed to the operators as arguments.
"""

from __future__ import annotations

# Texts that the exports use for a missing value; an exact match becomes null.
MISSING_TOKENS = (
    "", "N/A", "NA", "NULL", "null", "n/a", "NaN", "nan", "None", "#N/A", "#NA",
    "#N/A N/A", "<NA>", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# Deal export columns, in export order.
DEAL_COLUMNS = (
    "deal_id", "account_id", "opportunity_id", "deal_name", "created_raw", "activated_raw",
    "membership_type", "membership_length", "installments", "area_1", "area_2", "area_3",
    "area_4", "area_5", "auto_renewal_date", "opt_out_window_start", "opt_out_window_end",
    "opt_out_received",
)

# Deal columns that no later step reads.
UNUSED_DEAL_COLUMNS = (
    "deal_name", "created_raw", "auto_renewal_date", "opt_out_window_start",
    "opt_out_window_end", "opt_out_received",
)

# Key columns whose null share decides whether a deal row is kept.
DEAL_COMPLETENESS_COLUMNS = (
    "deal_id", "account_id", "opportunity_id", "activated_raw", "membership_type",
    "membership_length", "area_1",
)
DEAL_MAX_MISSING_SHARE = 0.15

PRACTICE_AREA_COLUMNS = ("area_1", "area_2", "area_3", "area_4", "area_5")

# Deal activation text formats, tried in this order.
DEAL_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")

# Membership lengths that mean "see the installment count instead".
LENGTH_SENTINELS = ("Other (see Description)", "Other (see Deal Notes)", "no value")
NO_VALUE = "no value"
WAITLIST_KEYWORD = "waitlist"

# Term statuses.
RENEWAL = "Renewal"
CHURNED = "expired, with 3 months grace period"
EXPIRED = "expired"
ACTIVE = "active"
TERM_STATUSES = (RENEWAL, CHURNED, EXPIRED, ACTIVE)
GRACE_MONTHS = 3

# Length bin labels by ordinal, and the fixed month edges the business uses.
LENGTH_BIN_LABELS = ("Less than 1 year", "1-2 years", "2-3 years", "3-5 years")
FIXED_LENGTH_EDGES = (0, 12, 18, 36, 60)
LENGTH_BIN_FIELDS = ("len_less_than_1_year", "len_1_2_years", "len_2_3_years", "len_3_5_years")

# Opportunity export columns, in export order.
OPPORTUNITY_COLUMNS = (
    "opportunity_id", "account_id", "contact_id", "opportunity_name", "stage", "lead_source",
    "created_raw", "review_set_raw", "review_done_raw", "meeting_set_raw", "order_date_raw",
    "disposition_date_raw", "meeting_done_raw", "meeting_at_raw", "number_of_opportunities",
)

# Raw opportunity date columns and the parsed names they become.
OPPORTUNITY_DATE_COLUMNS = (
    ("created_raw", "created_at"),
    ("review_set_raw", "review_set_at"),
    ("review_done_raw", "review_done_at"),
    ("meeting_set_raw", "meeting_set_at"),
    ("order_date_raw", "order_at"),
    ("disposition_date_raw", "disposition_at"),
    ("meeting_done_raw", "meeting_done_at"),
    ("meeting_at_raw", "meeting_time_at"),
)
# Milestones whose distance from the creation is reported, and their parsed times.
FUNNEL_MILESTONES = (
    ("review_set", "review_set_at"), ("review_done", "review_done_at"),
    ("meeting_set", "meeting_set_at"), ("disposition", "disposition_at"),
)
OPPORTUNITY_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "yyyy-MM-dd")

# Funnel vocabulary.
DEAL_STAGE = "Deal"
NO_DEAL_STAGE = "No Deal"
PROSPECT_STAGE = "Prospect or Lead"
CLOSED_STAGES = (DEAL_STAGE, NO_DEAL_STAGE)
OPPORTUNITY_CREATED = "Opportunity Created"
MILESTONES = ("Case Review Set", "Case Review Completed", "Enrollment Meeting Set")
PLEASE_CHECK = "Please Check"
# Funnel positions of the dropout stages, first to last.
FUNNEL_ORDER = ("Opportunity Created", "Case Review Set", "Case Review Completed",
                "Enrollment Meeting Set", "Deal")
STAGE_FIELDS = ("stage_opportunity_created", "stage_case_review_set",
                "stage_case_review_completed", "stage_enrollment_meeting_set", "stage_deal")
DEFAULT_LEAD_SOURCE = "SELF GEN"

# Attorney activity export columns.
ACTIVITY_COLUMNS = (
    "account_id", "matched_raw", "login_name", "attorney_id", "matched_count", "has_login",
    "avg_attys_per_case", "engaged_or_hired_count", "response_count", "calendaring_count",
    "viewed_count", "avg_response_hours", "engaged_count", "export_file", "exported_at",
)
ACTIVITY_METRICS = (
    "matched_count", "has_login", "avg_attys_per_case", "engaged_or_hired_count",
    "response_count", "calendaring_count", "viewed_count", "avg_response_hours", "engaged_count",
)

# Feature table columns dropped before scaling (not model features).
NON_MODEL_COLUMNS = ("len_less_than_1_year", "oppty_count", "viewed_count",
                     "avg_response_hours", "engaged_count")

# Report wording for the two predicted classes.
CHURN_TEXT = "possible churn"
RENEW_TEXT = "Most likely to renew/upgrade"

# Regularisation grid: inverse strengths C and penalties.
C_GRID = (0.1, 1.0, 10.0, 100.0, 1000.0)
PENALTIES = ("l1", "l2")

"""Onboarding domain model: funnel steps, user stages and source feed codes.

KYC ("know your customer") is the identity check.
"""

from typing import NamedTuple


class Step(NamedTuple):
    """A tracked funnel step. Events are matched to it on their exact ``step_name``."""

    order: int
    name: str

    @property
    def column(self) -> str:
        """Name of the step's column in tables with one count per step."""
        return self.name.lower()

    @property
    def time_column(self) -> str:
        """Name of the step's column in tables with one timestamp per step."""
        return f"{self.column}_at"


class Transition(NamedTuple):
    """A transition between consecutive steps; ``column`` holds its duration in hours."""

    order: int
    label: str
    column: str
    start: Step
    end: Step


class Stage(NamedTuple):
    """A user onboarding stage; ``flag`` names its boolean column in ``dim_users``, if any."""

    order: int
    label: str
    flag: str | None


STEPS = (
    Step(1, "VIEWED_SIGNUP"),
    Step(2, "STARTED_REGISTRATION"),
    Step(3, "KYC_COMPLETED"),
    Step(4, "CARD_ACTIVATED"),
    Step(5, "FIRST_TOPUP"),
)
VIEWED_SIGNUP, STARTED_REGISTRATION, KYC_COMPLETED, CARD_ACTIVATED, FIRST_TOPUP = STEPS
STEP_NAMES = tuple(step.name for step in STEPS)

TRANSITIONS = (
    Transition(1, "Signup → Registration", "time_signup_to_reg", *STEPS[0:2]),
    Transition(2, "Registration → KYC", "time_reg_to_kyc", *STEPS[1:3]),
    Transition(3, "KYC → Card", "time_kyc_to_card", *STEPS[2:4]),
    Transition(4, "Card → Top-up", "time_card_to_topup", *STEPS[3:5]),
)

STAGES = (
    Stage(1, "Signed up", None),
    Stage(2, "KYC approved", "has_kyc_approved"),
    Stage(3, "Card activated", "has_card_activated"),
    Stage(4, "First top-up", "has_topup"),
)

# Codes expected from the source systems. Real feeds also contain other values, and strings are
# never trimmed or case-folded to force a match.
APPROVED = "APPROVED"
KYC_STATUSES = (APPROVED, "FAILED", "PENDING")
CARD_PAYMENT = "CARD_PAYMENT"
ATM_WITHDRAWAL = "ATM_WITHDRAWAL"
TRANSFER = "TRANSFER"
TRANSACTION_TYPES = (CARD_PAYMENT, ATM_WITHDRAWAL, TRANSFER)
CARD_TYPES = ("Virtual", "Physical")
DEVICES = ("iOS", "Android", "Web")
CHANNELS = ("Organic", "Paid Search", "Referral", "Social", "Influencer")
COUNTRIES = ("AT", "DE", "UK", "FR", "ES", "IT")
MAIN_CATEGORIES = (
    "Groceries",
    "Restaurants",
    "Transport",
    "Online Shopping",
    "Travel",
    "Subscriptions",
)

# User attributes that reports segment by.
SEGMENT_COLUMNS = ("country", "device", "marketing_channel")

"""Campaign parameters.

Each campaign is the same recipe with different constants; the constants live
here as frozen dataclasses so a new campaign is a new preset, not new code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class SpendTier:
    """One tier: a spend band on the baseline ``a`` OR a score cut-off.

    ``low``/``high`` bound the band; ``low_inclusive``/``high_inclusive`` say
    whether the bounds belong to it. ``null_or_zero`` makes a NULL baseline (or
    one at or below ``low``) match, as the inactive tiers do.
    """

    name: str
    low: float | None
    high: float | None
    low_inclusive: bool
    high_inclusive: bool
    score_col: str
    score_cut: float
    uplift: int | None
    offer: int | None
    flat_target: int | None = None
    null_or_zero: bool = False


@dataclass(frozen=True)
class CampaignMeta:
    campaign_id: int
    start: dt.date
    end: dt.date
    expiry: dt.date
    channel: str | None = None


@dataclass(frozen=True)
class AudiencePreset:
    name: str
    products: tuple[str, ...]
    rules: tuple[str, ...]
    score_month: str
    score_products: tuple[str, ...]
    tiers: tuple[SpendTier, ...]
    holdout_fraction: str
    holdout_salt: str
    campaigns: dict[str, CampaignMeta]
    seed_groups: tuple[str, ...]
    seed_salts: tuple[str, str, str]
    cap: int = 6000
    step: int = 100


# Seasonal spend-and-get offer: products A, B and C, six months of spend.
SEASONAL_TIERS = (
    SpendTier("1.SPEND_MORE_OVER", 2000, None, True, False, "p_over", 0.85, 2000, 100),
    SpendTier("2.SPEND_MORE_UNDER", 1000, 2000, False, False, "p_under", 0.80, 1000, 100),
    SpendTier("3.SPEND_LESS", 0, 1000, False, True, "p_less", 0.80, 500, 50),
    SpendTier("4.SPEND_INACTIVE", None, 0, False, True, "p_inactive", 0.70, None, None,
              null_or_zero=True),
)

SEASONAL = AudiencePreset(
    name="seasonal",
    products=("A", "B", "C"),
    rules=("inactive", "not_marketable", "missing_contact", "consent_gap", "low_headroom"),
    score_month="2022Nov",
    score_products=("A", "B", "C"),
    tiers=SEASONAL_TIERS,
    holdout_fraction="0.1",
    holdout_salt="seasonal23:holdout",
    campaigns={
        p: CampaignMeta(cid, d("2023-11-01"), d("2023-11-30"), d("2023-11-02"))
        for p, cid in (("A", 5001), ("B", 5002), ("C", 5003))
    },
    seed_groups=("product", "product_variant", "segment", "tier"),
    seed_salts=("seasonal23:seed2", "seasonal23:seed3", "seasonal23:seed4"),
)
SEASONAL_SPEND_WINDOW = (d("2023-04-01"), d("2023-09-30"))
SEASONAL_SPEND_UNITS = (160, 161, 450, 550)
SEASONAL_ARM_SALT = "seasonal23:arm"
SEASONAL_ARM_SHARE = "0.5"
SEASONAL_ARM_LABEL = "SCH"

# Partner segments for the non-scheme half: product -> (segment, partner
# merchant spellings, segment for other merchants).
PARTNER_SEGMENTS = {
    "A": ("RP_A", (), None),
    "B": ("RP_B", (), None),
    "C": ("RP_C_PARTNER", ("Fernhill Home", "FERNHILL HOME LTD"), "RP_C_OTHER"),
}

# Target bands for reporting: label, lower bound, lower inclusive, upper bound,
# upper inclusive. The gap between 1999 and 2000 belongs to no band.
TARGET_BANDS = (
    ("$1000", None, False, 1000, True),
    ("$1001-$1199", 1000, False, 1200, False),
    ("$1200-$1499", 1200, True, 1500, False),
    ("$1500-$2000", 1500, True, 1999, True),
    ("$2001-$3000", 2000, True, 3000, True),
    ("$3001-$4000", 3000, False, 4000, True),
    ("$4001-$6000", 4000, False, 6000, True),
    ("$6000+", 6000, False, None, False),
)

# Travel spend-and-get offer: product D, a year of international spend.
TRAVEL_TIERS = (
    SpendTier("1.TRAVEL_HIGH", 2000, None, True, False, "p_over", 0.80, 2000, 150),
    SpendTier("2.TRAVEL_MID", 1001, 2000, False, False, "p_under", 0.80, 1500, 100),
    SpendTier("3.TRAVEL_LOW", 0, 1000, False, False, "p_less", 0.70, 1200, 50),
    SpendTier("4.TRAVEL_NONE", 0, 0, True, True, "p_inactive", 0.70, None, 50,
              flat_target=1000, null_or_zero=True),
)

TRAVEL = AudiencePreset(
    name="travel",
    products=("D",),
    rules=("inactive", "not_marketable", "missing_contact", "low_headroom"),
    score_month="2023May",
    score_products=("D",),
    tiers=TRAVEL_TIERS,
    holdout_fraction="0.4",
    holdout_salt="travel23:holdout",
    campaigns={"D": CampaignMeta(6001, d("2023-07-04"), d("2023-09-30"), d("2023-07-05"))},
    seed_groups=("tier",),
    seed_salts=("travel23:seed2", "travel23:seed3", "travel23:seed4"),
)
TRAVEL_SPEND_WINDOW = (d("2022-04-01"), d("2023-03-30"))
TRAVEL_SPEND_UNITS = (330,)
TRAVEL_SEGMENT = "TRAVEL"
# Quarter label -> (first month key, last month key).
TRAVEL_QUARTERS = (
    ("Q1", "202204", "202206"),
    ("Q2", "202207", "202209"),
    ("Q3", "202210", "202212"),
    ("Q4", "202301", "202303"),
)


@dataclass(frozen=True)
class RatePreset:
    products: tuple[str, ...] = ("D",)
    rules: tuple[str, ...] = ("inactive", "not_marketable", "missing_contact", "non_transactor")
    transactor_window: tuple[dt.date, dt.date] = (d("2023-01-01"), d("2023-12-31"))
    transactor_types: tuple[str, ...] = ("SCH",)
    transactor_units: tuple[int, ...] = (330,)
    suppressed_grades: tuple[str, ...] = ("CR4", "CR5")
    arm_share: str = "0.5"
    arm_salt: str = "rate24:arm"
    second_share: str = "0.5"
    second_salt: str = "rate24:arm2"
    arms: tuple[str, str, str] = ("LOW_RATE", "IFP_3M", "IFP_6M")
    holdout_fraction: str = "0.1"
    holdout_salt: str = "rate24:holdout"
    seed_salt: str = "rate24:seed"
    campaign: CampaignMeta = field(
        default_factory=lambda: CampaignMeta(7001, d("2024-02-26"), d("2024-03-25"),
                                             d("2024-02-27"), "EDM"))


RATE = RatePreset()


@dataclass(frozen=True)
class OnboardingPreset:
    start: dt.date = d("2023-08-07")
    as_of: dt.date = d("2024-01-31")
    products: tuple[str, ...] = ("A", "B", "C", "D")
    programme_days: int = 60
    holdout_percent: int = 10
    # Country markers stripped from merchant names, in order.
    markers: tuple[str, ...] = ("NZ ", " NZ")
    # Merchants whose application channel is kept; all others become the fallback.
    approved_merchants: tuple[str, ...] = (
        "Harbour Cycles", "Kestrel Audio", "Lumen Optics", "Marlow Furnishings",
        "Northgate Pianos", "Orchard Dental", "Pebble Beds", "Quarry Stoneworks",
        "Ridgeway Tyres", "Saltmarsh Boats", "Tamarind Travel", "Umber Flooring",
        "Vantage Hearing", "Willowbank Vets", "Yarrow Kitchens", "Zephyr Spas",
    )
    channel_fallback: str = "Internet"
    # Wallet types that count for the wallet task.
    wallet_types: tuple[str, ...] = ("TapPhone", "WristPay", "RingPay", "BandPay", "PocketPay")
    card_use_types: tuple[str, ...] = ("SCH", "RF", "CASH")


ONBOARDING = OnboardingPreset()


@dataclass(frozen=True)
class FunnelPreset:
    strategy: str = "Onboarding Journey"
    program: str = "Welcome23"
    statuses: tuple[str, ...] = ("C", "S")
    launch_types: tuple[str, ...] = ("S", "P", "R")
    since: dt.date = d("2023-08-10")
    # Event kind -> stage label; the number prefix orders the dashboard axis.
    kind_stages: tuple[tuple[str, str], ...] = (
        ("SENT", "1. sent"), ("OPEN", "2. open"), ("CLICK", "30. click"),
        ("BOUNCE", "5. bounce"), ("OPTOUT", "6. opt out"), ("SKIPPED", "7. skipped"),
    )
    # Click stages: (column, LIKE pattern, stage label).
    click_stages: tuple[tuple[str, str, str], ...] = (
        ("offer_name", "Get_the_app%", "31. get the app"),
        ("offer_name", "Tell_me_more%", "32. tell me more"),
        ("offer_name", "Find_out_more%", "33. find out more"),
        ("offer_name", "Ways_to_pay%", "34. ways to pay"),
        ("offer_name", "Pay_Bill%", "35. pay bill"),
        ("offer_category", "Survey%", "36. survey"),
    )
    test_pattern: str = "%TEST%"


FUNNEL = FunnelPreset()

# Contact-record timestamp column -> stage label, per channel.
EMAIL_STAGES = (
    ("sent_at", "1. email sent"), ("skipped_at", "00. email skipped"),
    ("opened_at", "2. email open"), ("activated_at", "3. email activate"),
    ("bounced_at", "6. email bounce"), ("optout_at", "7. email opt_out"),
)
SMS_STAGES = (
    ("sent_at", "4. sms sent"), ("skipped_at", "01. sms skipped"),
    ("activated_at", "5. sms activate"), ("optout_at", "8. sms opt_out"),
)


@dataclass(frozen=True)
class ReportPreset:
    name: str
    campaign_ids: tuple[int, ...]
    labels: tuple[tuple[str, str], ...]
    strategy: str | None = None
    program: str | None = None
    send_window: tuple[dt.date, dt.date] | None = None
    stage_overrides: tuple[tuple[str, str], ...] = ()
    force_spend_qualified: str | None = None


SEASONAL_REPORT = ReportPreset(
    name="seasonal_report",
    campaign_ids=(5001, 5002, 5003),
    labels=(
        ("1.SPEND_MORE_OVER", "A. Avg Mthly + $2,000"),
        ("2.SPEND_MORE_UNDER", "B. Avg Mthly + $1,000"),
        ("3.SPEND_LESS", "C. Avg Mthly + $500"),
    ),
    strategy="Spend and Get",
    program="WinterBonus23",
    send_window=(d("2023-11-01"), d("2023-11-30")),
)

TRAVEL_REPORT = ReportPreset(
    name="travel_report",
    campaign_ids=(6001,),
    labels=(
        ("1.TRAVEL_HIGH", "A. Avg Mthly + $2,000"),
        ("2.TRAVEL_MID", "B. Avg Mthly + $1,500"),
        ("3.TRAVEL_LOW", "C. Avg Mthly + $1,200"),
        ("4.TRAVEL_NONE", "D. $1,000"),
    ),
    stage_overrides=(("7. email opt_out", "70. email opt_out"),
                     ("8. sms opt_out", "71. sms opt_out")),
)

RATE_REPORT = ReportPreset(
    name="rate_report",
    campaign_ids=(7001,),
    labels=(
        ("LOW_RATE", "Low purchase rate"),
        ("IFP_3M", "3 months interest free"),
        ("IFP_6M", "6 months interest free"),
    ),
    strategy="Rate Offer",
    program="RateTest24",
    send_window=(d("2024-02-26"), d("2024-03-25")),
    force_spend_qualified="N",
)


@dataclass(frozen=True)
class LaunchSelection:
    strategy: str = "Spend and Get"
    program: str = "TravelQ23"
    statuses: tuple[str, ...] = ("C", "S")
    launch_types: tuple[str, ...] = ("S", "P", "R")
    group: str | None = "TQ23-SG"
    window: tuple[dt.date, dt.date] | None = (d("2023-07-04"), d("2023-09-30"))


TRAVEL_LAUNCHES = LaunchSelection()

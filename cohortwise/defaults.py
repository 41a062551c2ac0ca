"""Default business parameters, used by operators unless the caller overrides them."""

from datetime import date, datetime

CHANNEL_COL = "acquisition_channel_id"
CHANNEL_KEYS = (CHANNEL_COL,)

# Observation window and the horizon for curves and projections.
STUDY_START = date(2024, 1, 1)
STUDY_CUTOFF = datetime(2025, 12, 31, 23, 59, 59)
HORIZON_MONTHS = 24

# Quarter-end cutoffs for backtesting the valuation.
BACKTEST_CUTOFFS = tuple(
    datetime.fromisoformat(f"{day} 23:59:59")
    for day in ("2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30")
)

# Churn definition: the inactivity threshold and the lifetime assigned to one-time buyers.
INACTIVE_DAYS = 90
SINGLE_ORDER_DAYS = 30
DAYS_PER_MONTH = 30.4375

PAID_CHANNELS = ("meta_ads", "google_ads")

# Valuation: annual cost of capital, the planning retention curve and spend elasticity.
ANNUAL_RATE = 0.12
WEIBULL_RATE = 0.38
WEIBULL_SHAPE = 0.82
SPEND_ELASTICITY = 0.85

# Minimum ratio of lifetime value (LTV) to customer acquisition cost (CAC) to count as profitable.
PROFITABLE_MULTIPLE = 2

# Standard planning assumptions for each main channel: hazard_mult, ci_width, m0, aov_margin, cac.
STANDARD_PLANS = {
    "organic_search": (0.65, 0.035, 46.0, 32.0, 0.0),
    "direct": (0.78, 0.04, 44.0, 28.0, 0.0),
    "google_ads": (1.0, 0.045, 42.0, 25.0, 46.0),
    "meta_ads": (1.3, 0.05, 38.0, 22.0, 38.0),
    "creator_network": (1.6, 0.06, 34.0, 18.0, 32.0),
}

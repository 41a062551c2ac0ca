"""Synthetic shop dataset, small enough to compute expected results by hand."""

from datetime import date

from tests.support import at, order

JANUARY = date(2025, 1, 1)
OCTOBER = date(2025, 10, 1)

TABLES = {
    "raw_customers": [
        ("C1", at("2025-01-10 14:00"), " Meta_Ads ", " us"),
        ("C2", at("2025-01-31 23:00"), "meta_ads", "CA"),
        ("C3", at("2025-01-20 09:00"), "meta_ads", "GB"),
        ("C4", at("2025-09-28 10:00"), "direct", "DE"),
        ("C5", at("2025-10-02 08:00"), "creator_network", "US"),
        ("C6", at("2025-02-01"), "google_ads", "US"),
        (None, at("2025-02-01"), "direct", "US"),
    ],
    "raw_orders": [
        order("O01", "C1", "2025-01-10 14:00", 100, 10, 35),
        order("O02", "C1", "2025-04-12 01:00", 200, 0, 70),
        order("O03", "C2", "2025-01-31 23:00", 80, 0, 28),
        order("O04", "C2", "2025-02-01", 100, 0, 35),
        order("O05", "C3", "2025-01-20 09:00", 60, 12, 21, 60),
        order("O06", "C4", "2025-10-02 23:59:59", 90, 0, 30),
        order("O08", "C5", "2025-10-02 23:59:58", 50, 0, 18),
        order("O07", "C5", "2025-10-02 23:59:58", 40, 10, 14),
        order("O07", "C5", "2025-10-03", 1),
        order("O09", "C9", "2025-05-05", 70, 0, 25),
        order("O10", "C6", "2025-02-01", 0),
        order(None, "C1", "2025-06-01", 50, 0, 18),
    ],
    "raw_channel_spend": [
        (JANUARY, "meta_ads", 60),
        (JANUARY, "meta_ads", 40),
        (date(2025, 2, 1), "google_ads", 500),
        (OCTOBER, "creator_network", 48),
        (None, "direct", 10),
    ],
    "landing_visits": [
        (2, "C1", at("2025-01-01"), "/?utm_source=google"),
        (1, "C1", at("2025-01-01"), "/?utm_source=meta"),
        (1, "C1", at("2025-01-01"), "/?utm_source=meta"),
        (3, "C1", at("2025-01-10 14:00"), "/"),
        (4, "C1", at("2025-01-10 14:00:01"), "/?utm_source=google"),
        (5, "C2", at("2025-01-30"), "/?utm_source=unheard"),
    ],
    "utm_rules": [(1, "meta", None, "meta_ads"), (2, "google", None, "google_ads")],
    "dim_acquisition_channel": [
        ("meta_ads", "Meta", "social"),
        ("google_ads", "Google", None),
    ],
    # These segments have zero churn, so their margins are plain annuities.
    "valuation_segments": [
        (1, "meta_ads", 10, 0, 0, 10, 2, 14),
        (2, "direct", 5, 0, 0, 30, -1, 0),
        (3, "radio", 2, 0, 0, 1, 0, 5),
    ],
    "dim_scenario_params": [(1, 0, 1), (2, 0.12, 0.5), (3, -1, 1)],
}

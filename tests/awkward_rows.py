"""Synthetic edge-case rows for every rule. Many are intentionally invalid."""

from datetime import date
from math import inf, nan

from tests.support import at, order

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

CUSTOMERS = [
    (
        "ties",
        at("2024-03-01"),
        f"\N{IDEOGRAPHIC SPACE}Meta_Ads{NBSP}",
        "\N{EM SPACE}us",
    ),
    ("ties", None, "direct", "CA"),
    ("ties", at("2024-03-01"), None, "CA"),
    ("ties", at("2024-03-01"), "META_ADS", "US"),
    ("Ties", at("2024-03-05"), "meta_ads\t", "NA"),
    ("ties ", at("2024-03-05"), "   ", ""),
    ("", at("2024-04-01"), 'a "quoted", broken\nchannel\r\nname\\', "#1"),
    ("clock", at("2024-03-10 02:30"), "direct", "US"),
    ("close", at("2024-01-02"), "google_ads", None),
    ("early", at("2022-06-01"), "organic_search", "DE"),
    ("late", at("2026-01-05"), "ÉTÉ", "FR"),
    ("edge90", at("2025-07-01"), "direct", "US"),
    ("past90", at("2025-07-01"), "direct", "US"),
    ("lapsed", at("2025-07-01"), "direct", "US"),
    ("undated", None, None, None),
    ("blank", at("2024-05-01"), "no_margin", "US"),
    ("refunder", at("2024-06-01"), "reversal", "US"),
    ("browser", at("2024-06-01"), "meta_ads", "US"),
    *[
        ("rejoiner", at(f"2024-{month:02d}-10"), "direct", "GB")
        for month in range(1, 8)
    ],
    (None, at("2024-01-01"), "direct", "US"),
    (None, None, None, None),
]

ORDERS = [
    order("T2", "ties", "2024-03-01", 50.0, 10.0, 18.0),
    order("T10", "ties", "2024-03-01", 40.0, 8.0, 14.0),
    order("t1", "ties", "2024-03-01", 1.005, 0.015, 2.675, -0.005),
    *[
        order("T3", "ties", "2024-05-30", status=status)
        for status in ("ok", " OK ", "OK", "x")
    ],
    order("T3", "Ties", "2024-05-30"),
    order("T3", None, "2024-05-30"),
    order("T4", "ties", "2024-08-28 00:00:00.000001", refund=100.0),
    order("T5", "ties ", "2024-03-04", 0.004, 0.001),
    order(
        "T6",
        "",
        "2024-04-02",
        80.0,
        12.0,
        status='note, with "quotes"\nand a second line',
    ),
    order("", "", "2024-04-03", status=""),
    order("D1", "clock", "2024-03-09 02:45"),
    order("D2", "clock", "2024-03-10 02:30"),
    order("D3", "clock", "2024-11-03 01:30"),
    order("M1", "close", "2024-01-31 23:59:59.5"),
    order("M2", "close", "2024-08-02 23:59:59"),
    order("M3", "close", "2024-11-30 23:59:59"),
    order("E1", "early", "2022-06-01"),
    order("E2", "early", "2023-10-15"),
    order("E3", "early", "2025-02-01"),
    order("L1", "late", "2026-01-06"),
    order("B1", "edge90", "2025-07-04 23:59:59"),
    order("B2", "edge90", "2025-10-02 23:59:59"),
    order("B3", "past90", "2025-10-02 23:59:58.999999"),
    order("B4", "lapsed", "2025-07-04 23:59:59"),
    order("U1", "undated", "2024-02-01"),
    order("U2", "undated", None),
    order("U2", "undated", None),
    order("N1", "blank", "2024-05-02", 30.0, None, nan, inf),
    order("N1", "blank", "2024-05-02", 30.0, None, nan, inf),
    order("N2", "blank", "2024-07-02", 30.0, 1.0, 1e10, -inf),
    *[
        order("X1", "ties", "2024-02-01", gross)
        for gross in (nan, inf, 0.0, -0.0, -5.0, None)
    ],
    order("X2", "ties", "2024-04-01", 9_999_999_999.995),
    order("R1", "refunder", "2024-06-01", 100.0, 20.0, 30.0),
    order("R2", "refunder", "2024-08-01", 100.0, 120.0, 30.0, 101.0),
    order("R3", "refunder", "2024-09-01", 100.0, -3.0, -1.0, 99.99),
    *[
        order("J1", "rejoiner", timestamp)
        for timestamp in ("2024-02-09", "2024-02-12", "2024-03-11")
    ],
    order("J1", "rejoiner", "2024-06-10"),
    order("J2", "rejoiner", "2024-05-10 00:00:00.000001"),
    order("G1", "ghost", "2024-05-05"),
    order(None, "ghost", None),
    order(None, None, None, None, None, None, None, None),
]

SPEND = [
    (date(2024, 6, 1), " Reversal", 30.0),
    (date(2024, 6, 1), "reversal", 10.005),
    (date(2024, 5, 1), "no_margin", -12.0),
    (date(2024, 3, 1), " ", 7.0),
    (date(2024, 3, 15), "meta_ads", 11.0),
    (date(2024, 2, 1), None, 5.0),
    (date(2024, 2, 1), "billboards", 900.0),
    *[(date(2024, 3, 1), "meta_ads", amount) for amount in (nan, inf, 1e12, None)],
    (None, None, 3.0),
]

_NULL_ORDER_FIELDS = (None,) * 7
REVISIONS = [
    (-2, at("2026-03-01"), False, *order("D1", "close", "2023-12-05")),
    (-1, at("2026-03-09"), True, "D2", *_NULL_ORDER_FIELDS),
    (9001, at("2026-03-02"), False, *order("D2", "clock", "2024-03-12")),
    (9002, at("2026-03-01"), True, "L1", *_NULL_ORDER_FIELDS),
    (9003, at("2026-03-01"), True, "E1", *_NULL_ORDER_FIELDS),
    (9004, at("2026-03-01"), False, *order("E1", "early", "2024-01-20", discount=None)),
    (9004, at("2026-03-01"), False, *order("E1", "early", "2024-01-20", discount=None)),
    (9005, at("2026-03-01"), False, *order("R1", "ghost", "2024-06-01")),
    (
        9006,
        at("2026-03-01"),
        False,
        *order("G1", "browser", "2024-06-05", status=" NEW "),
    ),
    (9007, at("2026-03-01"), False, *order("B1", "edge90", None)),
    (9008, at("2026-03-01"), False, *order("B3", "past90", "2025-10-01", 0.0)),
    (9009, at("2026-03-01"), False, *order("U1", None, "2024-02-01")),
    (9010, at("2026-03-01"), True, "never seen", *_NULL_ORDER_FIELDS),
]

_VALID_TIMESTAMP = "2024-02-29 10:00:00"
_AMOUNT_STRINGS = (
    *(
        "$1,234,567.50",
        "USD 5",
        f"7.005{NBSP}€",
        "-£0.005",
        "$-3",
        "007.10",
        "9999999999.994",
    ),
    *(
        "12,50",
        "(8.00)",
        "1.5e2",
        "$",
        ".5",
        "5.",
        "+5",
        "usd5",
        "U SD5",
        "1,23,456",
        "1234,567",
    ),
    *(
        "9999999999.995",
        "9" * 60,
        "0." + "4" * 60,
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "5\n",
        "\t5",
    ),
)
_TIMESTAMP_STRINGS = (
    *(
        "2024-02-29T23:59:59",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ),
    *(
        "2024-1-1 10:00:00",
        "2024-01-01",
        f"{_VALID_TIMESTAMP}Z",
        f" {_VALID_TIMESTAMP}",
        "2024-03-10 02:30:00",
        "",
    ),
)
_LINES = [
    *(
        "",
        BOM,
        " ",
        ",,,,,,,",
        '"","","","","","","",""',
        "a;b;c;d;e;f;g;h",
        "a,b,c,d,e,f,g,h,i",
    ),
    *(
        f"{BOM}order_id,b,c,d,e,f,g,h",
        '"order_id",b,c,d,e,f,g,h',
        f"{BOM * 2}order_id,,,,,,,",
    ),
    *(
        "order_id,b",
        f'A,C,{_VALID_TIMESTAMP},1,0,0,0,"open',
        f'A,C,{_VALID_TIMESTAMP},1,0,0,0,in"side',
    ),
    *(
        f'A,"C" ,{_VALID_TIMESTAMP},1,0,0,0,x',
        f',"C",{_VALID_TIMESTAMP},1,,,,x',
        f'"""",C,{_VALID_TIMESTAMP},1,,,," A,""B"" "',
    ),
    *(f"A,C,{_VALID_TIMESTAMP},0.004,0,0,0,x", f"A,C,{_VALID_TIMESTAMP},,0,0,0,x"),
    f'A,C,{_VALID_TIMESTAMP},1,0,0,0,"' + 'long, ""note"" ' * 20_000 + '"',
    *[f'A,C,{_VALID_TIMESTAMP},10,"{amount}",0,0,x' for amount in _AMOUNT_STRINGS],
    *[f"A,C,{timestamp},10,0,0,0,x" for timestamp in _TIMESTAMP_STRINGS],
]
LINES = [
    (-line_no, "awkward.csv", line_no, text) for line_no, text in enumerate(_LINES, 1)
]

_URLS = [
    *(
        None,
        "",
        "?",
        "/#?utm_source=photoapp",
        "/?x=1#utm_source=photoapp",
        "/&utm_source=invite",
    ),
    *("/?xutm_source=invite", "/?UTM_SOURCE=invite", "/?next=/a?utm_source=invite"),
    *(
        "/?utm_source&utm_source=invite",
        "/?utm_source=&utm_medium=cpc",
        "??utm_source=invite",
    ),
    *(
        "/?utm_sources=x&utm_source=a=b",
        "/?utm_medium=Free+Listing&utm_source=%20SearchCo%C2%A0",
    ),
    *(
        "/?utm_source=50%off+Sale",
        "/?utm_source=%FF+x",
        "/?utm_source=%+1",
        "/?utm_source=%2541",
    ),
    *(
        "/?utm_source=%EF%BF%BD+x",
        "/?utm_source=%C3é",
        "/?utm_source=a%2Bb%",
        "/?utm_source=+",
    ),
    *(
        "/?utm_source=searchco&utm_medium=shopping",
        "/?utm_source=photoapp&utm_medium=creator",
    ),
    *("/?utm_source=photoapp&utm_medium=other", "/a\nb?x=\n&utm_source=invite\n"),
    "/?" + "filler=1&" * 30_000 + "utm_source=invite",
]
VISITS = [
    *[(-index, "ties", at("2024-03-01"), url) for index, url in enumerate(_URLS, 1)],
    *[(-100, "clock", at("2024-01-01"), "/?utm_source=unknown")] * 2,
    (-101, "clock", at("2024-03-10 02:30:01"), "/"),
    (-102, "undated", at("2024-01-01"), "/"),
    (-103, None, at("2024-01-01"), "/"),
]

SEGMENTS = [
    (-1, "Odd ", 0, 0.0, -0.5, 10.0, 5.0, 10.0),
    (-2, "odd", 3, 1e6, 4.0, 10.0, 5.0, 11.0),
    (-3, "odd", 4, 1.0, 0.1, -10.0, -5.0, -1.0),
    (-4, "odd", 5, 1.0, 0.1, 10.0, 1e6, 10.001),
    (-5, "odd", 6, 0.0, 0.1, 10.0, 5.0, 129.999),
    (-6, "odd", 7, 0.0, 0.1, 10.0, 5.0, 130.0),
    (-7, "odd", 1, -0.1, 0.1, 1.0, 1.0, 1.0),
    (-8, "odd", 1, nan, 0.1, 1.0, 1.0, 1.0),
    (-9, "odd", 1, 1.0, None, 1.0, 1.0, 1.0),
    (-10, "odd", 1, 1.0, 0.1, -inf, 1.0, 1.0),
]

SCENARIOS = [
    (-1, -1.0, 1.0),
    (-2, nan, 1.0),
    (-3, 0.1, inf),
    (-4, -0.5, -1.0),
    (-5, 0.0, 0.0),
]

TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_channel_spend": SPEND,
    "order_revisions": REVISIONS,
    "order_csv_lines": LINES,
    "landing_visits": VISITS,
    "valuation_segments": SEGMENTS,
    "dim_scenario_params": SCENARIOS,
}

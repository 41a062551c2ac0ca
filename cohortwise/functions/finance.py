"""Formulas shared by the observed, planned and fitted valuations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.defaults import PROFITABLE_MULTIPLE

# Payback status labels as displayed in dashboards.
ORGANIC = "Organic / Pure Profit"
UNRECOVERED = "Unrecovered Capital"
RECOVERED = "Breakeven / Recovered"
PROFITABLE = "Profitable Compounding"


def weibull_cumulative_hazard(
    months: Column, rate: Column, shape: Column | float
) -> Column:
    """Return the cumulative hazard H(t) = (rate * t)^shape. Survival is exp(-H(t))."""
    return F.pow(rate * months, shape)


def discount_factor(months: Column, annual_rate: Column | float) -> Column:
    """Return the present value of a dollar received after ``months``, at ``annual_rate``."""
    return F.pow(F.lit(annual_rate) + 1, -months / 12)


def ltv_to_cac_ratio(ltv: Column, cac: Column) -> Column:
    """Divide lifetime value by acquisition cost; null unless the cost is positive."""
    return F.when(cac > 0, ltv / cac)


def is_paid_back(ltv: Column, cac: Column) -> Column:
    """Return true if lifetime value covers the acquisition cost or the cost is not positive."""
    return (cac <= 0) | (ltv >= cac)


def classify_payback(
    ltv: Column, cac: Column, multiple: float = PROFITABLE_MULTIPLE
) -> Column:
    """Assign a payback status by comparing lifetime value with acquisition cost."""
    return (
        F.when(cac == 0, ORGANIC)
        .when(ltv < cac, UNRECOVERED)
        .when(ltv < cac * multiple, RECOVERED)
        .otherwise(PROFITABLE)
    )

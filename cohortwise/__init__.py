"""Customer unit economics on Spark: cohorts, payback, churn survival and lifetime value."""

__version__ = "0.2.0"

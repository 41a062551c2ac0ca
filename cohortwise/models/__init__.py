"""Statistical models of churn and customer value, fitted by Spark aggregations."""

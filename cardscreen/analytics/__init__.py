"""Reports for fraud analysts on data quality, rule performance and fraud patterns."""

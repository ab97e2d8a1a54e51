"""Campaign delivery and performance: reach, geotargeting, attribution and propensity."""

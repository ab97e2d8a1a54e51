"""Household jobs: mailing records and addresses, households, land parcels and device home locations."""

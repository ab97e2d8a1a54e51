"""Data exchange jobs: staged count file loads, count transfers and delimited text exports."""

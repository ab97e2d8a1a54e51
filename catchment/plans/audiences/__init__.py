"""Jobs that build, validate, export and purge advertiser audiences (device lists)."""

"""Visit attribution: geofence matching, campaign delivery and footfall analysis."""

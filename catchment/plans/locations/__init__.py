"""Measured locations: location lists, the persisted cell map and spatial relationships between locations."""

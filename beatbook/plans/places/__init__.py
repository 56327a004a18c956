"""Spatial analysis of incidents: grid cells, hotspots, intersections and externally defined zones."""

"""Spatial analysis of markets and counties: containment, proximity and adjacency."""

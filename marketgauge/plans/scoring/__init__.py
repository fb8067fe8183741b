"""Compute indicator, pillar and total scores for each market from vendor interviews."""

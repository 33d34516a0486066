"""Opponent-adjusted team ratings."""

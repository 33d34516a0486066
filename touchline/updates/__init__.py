"""Incrementally apply the feed of new, corrected and withdrawn matches without a full reload."""

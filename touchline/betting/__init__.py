"""Betting odds analysis: implied probabilities and predictive accuracy."""

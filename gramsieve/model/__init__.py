"""Naive Bayes model: count aggregation, scoring, persistence, updates, validation and explanation."""

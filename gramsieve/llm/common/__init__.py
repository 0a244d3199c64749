"""Shared operator utilities: Python tasks, word splitting, tokenisation, sampling and linear models."""

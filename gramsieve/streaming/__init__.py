"""Streaming jobs that incrementally update a store as files, objects and verdicts arrive.

No job uses a watermark, so late files and label corrections are never dropped. The stored results
are independent of arrival order, batch size and restarts, except for the predictions made during
online learning.
"""

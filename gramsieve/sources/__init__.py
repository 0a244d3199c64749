"""Readers and writers for input tables, individual files, numbered lines, versioned stores and prediction exports."""

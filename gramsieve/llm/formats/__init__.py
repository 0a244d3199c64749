"""Indexed file formats: compressed token ids and packaged web archives."""

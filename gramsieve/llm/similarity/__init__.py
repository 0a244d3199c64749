"""Similarity search: near-duplicate text detection and nearest-neighbour vector search."""

"""Document-level scoring and classification: quality, similarity to a target corpus and toxicity."""

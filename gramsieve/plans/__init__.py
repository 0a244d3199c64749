"""Query plan utilities shared by the operators: lineage truncation, size-aware joins and skew-safe row numbering."""

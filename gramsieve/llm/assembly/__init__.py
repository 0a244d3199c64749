"""Training set assembly: source mixing and sequence packing."""

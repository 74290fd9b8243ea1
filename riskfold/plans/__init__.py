"""Credit-specific jobs composed from the generic operators."""

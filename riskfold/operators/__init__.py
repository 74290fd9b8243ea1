"""Generic DataFrame operators: aggregation specs, encoding, scaling,
selection, sampling, profiling and tree-ensemble evaluation."""

"""Jobs composed from the operators, including the ones that write tables."""

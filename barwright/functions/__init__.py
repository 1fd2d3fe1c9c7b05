"""Column expressions and window definitions shared by the operators."""

"""Column expressions and small per-file helpers shared by the operators."""

"""Column expressions and array conversions used by the operators."""

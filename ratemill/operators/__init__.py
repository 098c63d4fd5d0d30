"""Schema-agnostic DataFrame operators, configured through column roles."""

"""Schema-agnostic DataFrame operators, parameterized by columns, domains and rules."""

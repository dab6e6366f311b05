"""Column-level and small plan-level helpers shared by the operators."""

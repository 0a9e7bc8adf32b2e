"""Column expressions shared by the loaders and operators."""

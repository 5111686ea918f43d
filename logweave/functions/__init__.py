"""Column expressions shared by the operators: text, time and numeric helpers."""

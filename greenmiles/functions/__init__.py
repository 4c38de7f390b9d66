"""Column expressions shared by all operators (rules, rounding, text, dates)."""

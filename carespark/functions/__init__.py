"""Column expressions shared by the operators: metric formulas, dates and display formats."""

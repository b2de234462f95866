"""Column expressions shared by the operators (text repair, parsing, dates,
p-values, labels)."""

"""Column expressions shared by the operators: text cleaning, amount parsing, keys, JSON."""

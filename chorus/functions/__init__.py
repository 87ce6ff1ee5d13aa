"""Column expressions shared by the operators: splitting, tokenising, terms."""

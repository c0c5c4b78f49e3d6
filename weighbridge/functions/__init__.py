"""Column expressions for the formulas and parsing rules shared by the operators."""

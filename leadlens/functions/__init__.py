"""Column expressions: text cleaning, number and date parsing, rule sets."""

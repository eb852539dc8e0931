"""Column expressions shared by the operators: JSON, dates, URLs and title words."""

"""Column expressions shared by all operators: text, money, ids, dates, labels and display."""

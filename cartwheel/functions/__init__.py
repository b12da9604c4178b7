"""Column expressions shared by the jobs: text, dates, money and ratios."""

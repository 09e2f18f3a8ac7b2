"""Column expressions shared by the models, checks and reports."""

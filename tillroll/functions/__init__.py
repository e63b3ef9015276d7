"""Column expressions shared by every report: money, rates and bands."""

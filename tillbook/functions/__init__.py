"""Column expressions shared by every job: money, dates, accounts and CSV parsing."""

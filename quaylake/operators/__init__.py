"""Reusable DataFrame operators: quality rules, change application, order reshaping."""

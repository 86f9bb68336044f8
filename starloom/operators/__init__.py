"""Warehouse operators: surrogate keys, dimensions, calendars, facts, history, checks, profiles."""

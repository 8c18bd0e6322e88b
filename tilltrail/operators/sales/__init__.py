"""Parsing and analysis of sales exports."""

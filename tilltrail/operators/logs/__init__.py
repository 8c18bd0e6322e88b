"""Parsing and analysis of web server access logs."""

"""Readers for topics, the product table, offset commits and archives."""

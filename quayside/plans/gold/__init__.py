"""Valuation of declarations against market prices, and the data marts built on it."""

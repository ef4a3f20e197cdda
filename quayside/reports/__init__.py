"""Analytical reports on the product lake. Each takes lake rows and returns a DataFrame."""

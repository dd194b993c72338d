"""Retail domain: orders, payments, products and reviews."""

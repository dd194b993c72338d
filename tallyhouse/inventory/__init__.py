"""Inventory management: stock, suppliers, purchasing and order fulfilment."""

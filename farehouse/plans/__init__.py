"""Warehouse jobs for the bronze, silver and gold layers, including full refresh and corrections."""

"""Logical plans shared by reports: sales at each grain, catalog lookups and SQL views."""

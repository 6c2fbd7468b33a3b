"""Recipes, and the flows and scenarios that run them."""

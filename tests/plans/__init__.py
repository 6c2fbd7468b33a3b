"""Tests for recipes, flows and scenarios."""

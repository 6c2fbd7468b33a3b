"""Tests for shop job behavior that the reference SQL queries cannot cover."""

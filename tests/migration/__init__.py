"""Tests for migration job behaviour that their reference SQL statements cannot express."""

"""Skew-resistant DataFrame operations that stay parallel when one key holds most of the rows."""

"""Relational operators that keep partitions balanced under data skew."""

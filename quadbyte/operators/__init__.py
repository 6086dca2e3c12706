"""Operators: functions that take DataFrames, plus any output paths, and return DataFrames."""

"""Operators: functions from catalog DataFrames to result DataFrames."""

"""Operators that plain Spark lacks, written as DataFrame plans: change data
capture, guarded merges, expectations, key checks, publishing and layout."""

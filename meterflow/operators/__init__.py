"""DataFrame operators.  Each takes and returns DataFrames and covers every meter at once."""

"""Compositions of the operators: the lazy model, stored warehouse jobs, the query catalogue."""

"""Graph operators: functions from an edge DataFrame ``src, dst`` to a DataFrame."""

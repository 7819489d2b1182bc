"""What the operators compute inside a task, on one bounded slice of rows at a time."""

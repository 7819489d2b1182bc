"""Column expressions: exact arithmetic, calendar periods, energy and stock levels."""

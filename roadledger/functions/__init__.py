"""Column expressions: Jalali calendar, clock texts, Persian text."""

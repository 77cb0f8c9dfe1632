"""Column expressions implementing the warehouse's rules for names, times, averages and points."""

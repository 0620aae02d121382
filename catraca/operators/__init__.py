"""Table-level jobs on ticketing data: parsing, roll-ups, cleaning, reports, regressions and log checks."""

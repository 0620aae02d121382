"""Where ticketing data comes from and where reports go: landing tables, file inventory, CSV and ZIP scans, sinks."""

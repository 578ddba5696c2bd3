"""Table reads, file and catalog loads, saved queries, and CSV, JSON and workbook exports."""

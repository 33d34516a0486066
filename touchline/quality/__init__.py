"""Data quality checks for downloads, match records, team names and published totals."""

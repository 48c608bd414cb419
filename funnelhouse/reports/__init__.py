"""Reports that transform warehouse or raw tables into datasets for charts and data checks."""

"""Data quality checks that detect and quantify raw data issues and the impact of cleaning."""

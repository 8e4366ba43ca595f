"""Data quality audits for the source files, the cleaning rules and the cleaned trips."""

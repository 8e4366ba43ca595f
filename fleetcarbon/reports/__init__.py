"""CO2 reports: trends over time, distribution across trips and what-if scenarios."""

"""Geographic analysis of CO2 emissions by zone, borough and route, and of the route network."""

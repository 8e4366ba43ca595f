"""Carbon accounting for taxi fleets on Apache Spark."""

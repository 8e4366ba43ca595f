"""Taxi fleet definitions and table naming."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet: `name` prefixes its files and tables, and `vehicle_type` is its emission factor lookup key."""

    name: str
    vehicle_type: str

    def table(self, stage: str) -> str:
        """Return the fleet's table name for a stage, such as `yellow_clean`."""
        return f"{self.name}_{stage}"


YELLOW = Fleet("yellow", "yellow_taxi")
GREEN = Fleet("green", "green_taxi")
FLEETS = (YELLOW, GREEN)
VEHICLE_TYPES = [fleet.vehicle_type for fleet in FLEETS]


def get_stage_table_names(stage: str) -> list[str]:
    """Return every fleet's table name for a stage."""
    return [fleet.table(stage) for fleet in FLEETS]

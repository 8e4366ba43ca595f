"""SQL feature expressions for the cell models. Each accepts nulls and any finite value."""

LOG_MILES = "ln(greatest(trip_distance, 0.01D))"
SAME_ZONE = "pulocationid = dolocationid"

# Route distance is roughly symmetric, so order the zone IDs to pool trips from both directions.
LOWER_ZONE = "IF(pulocationid > dolocationid, dolocationid, pulocationid)"
HIGHER_ZONE = "IF(pulocationid > dolocationid, pulocationid, dolocationid)"


def signed_log(expr: str) -> str:
    """Return SQL for a sign-preserving log1p transform, defined for zero and negative values."""
    return f"sign({expr}) * log1p(abs({expr}))"


def log_bucket(expr: str, resolution: int) -> str:
    """Return SQL for a log-scale bucket index. Bucket widths grow by a fraction of about `1 / resolution`."""
    return f"floor({resolution} * log1p(abs({expr})))"

"""Tests for emission factor CSV validation. The malformed lines are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from fleetcarbon.functions.csv_fields import parse_csv_line
from fleetcarbon.operators.frames import local_frame
from fleetcarbon.quality.factor_files import EDITIONS, GAPS, QUARANTINE, vet_editions
from tests.tables import make_dataframe


def reference_split_line(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else [field.strip(" ") or None for field in fields]


def test_parse_csv_line_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," \n', repeat=length)
    ]
    lines += [
        '"' + 'é"",' * 20_000 + '"',
        '"' + "x" * 100_000,
        "," * 20_000,
        '\ttab\t,\\",🚕',
    ]
    lines_df = local_frame(spark, [[line] for line in lines], {"line": "string"})
    parsed_df = lines_df.select("line", parse_csv_line(F.col("line")))
    assert dict(parsed_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_stores_valid_rows_quarantines_invalid_rows_and_reports_gaps(spark, warehouse):
    csv_files = {
        "a.csv": [
            "MPG_CITY,vehicle_type,co2_grams_per_mile",
            '20,yellow_taxi," 0380"',
            *["1,green_taxi,1"] * 2,
        ],
        "b.csv": [
            "vehicle_type,co2_grams_per_mile",
            "yellow_taxi,1234567890",
            "green_taxi,٣",
            "green_taxi,7",
        ],
        "c.csv": [None],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in csv_files.items()
        for line_no, text in enumerate(lines)
    ]
    vet_editions(make_dataframe(spark, rows, "emission_csv_lines"), warehouse)
    assert sorted(warehouse.read(EDITIONS).collect()) == [
        ("a.csv", "yellow_taxi", None, 20, None, 380, None),
        ("b.csv", "green_taxi", None, None, None, 7, None),
    ]
    quarantined = sorted(warehouse.read(QUARANTINE).collect())
    assert [row.status for row in quarantined] == ["repeated_type"] * 2 + [
        "bad_factor"
    ] * 2
    assert sorted(warehouse.read(GAPS).collect()) == [
        ("a.csv", "green_taxi"),
        ("b.csv", "yellow_taxi"),
        ("c.csv", "green_taxi"),
        ("c.csv", "yellow_taxi"),
    ]

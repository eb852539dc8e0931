from datetime import datetime

from pyspark.sql.functions import col

from seasonlake.functions.dates import clock_hour, in_utc_year, utc_time
from seasonlake.model import TEXT, schema

TIMES = {
    "2024-01-05": datetime(2024, 1, 5),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2024-10-06T02:30:00Z": datetime(2024, 10, 6, 2, 30),
    "2024-01-01T00:30:00+09:00": datetime(2023, 12, 31, 15, 30),
    "2023-12-31T21:00:00-05:00": datetime(2024, 1, 1, 2),
    "2023-12-31T23:45:00-00:30": datetime(2024, 1, 1, 0, 15),
    "2025-01-01T08:59:59+09:00": datetime(2024, 12, 31, 23, 59, 59),
    "2025-01-01T09:00:00+09:00": datetime(2025, 1, 1),
}
INVALID_TIMES = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2024-13-01",
    "2023-02-29",
    "2024-01-05\n",
    " 2024-01-05",
    "2024-01-05 10:00:00",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00",
    "2024-01-05T10:00:00.5Z",
    "2024-01-05T10:00:00+ab:cd",
    "Jan 5, 2024",
]


def evaluate(build, values, column_fn):
    df = build.frame(schema(text=TEXT), [(value,) for value in values]).repartition(2)
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_valid_dates_parse_to_utc_and_invalid_dates_to_null(build):
    expected = {**TIMES, **dict.fromkeys(INVALID_TIMES)}
    assert evaluate(build, expected, utc_time) == expected


def test_in_utc_year_handles_offsets_across_year_boundaries(build):
    result = evaluate(
        build, [*TIMES, *INVALID_TIMES], lambda text: in_utc_year(text, 2024)
    )
    assert {text for text in result if result[text]} == {
        t for t in TIMES if TIMES[t].year == 2024
    }


def test_clock_hour_requires_valid_hh_mm_format(build):
    expected = {
        "00:00": 0,
        "23:59": 23,
        "24:00": None,
        "9:30": None,
        "09:60": None,
        "late": None,
    }
    assert evaluate(build, expected, clock_hour) == expected

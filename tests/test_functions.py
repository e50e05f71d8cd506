from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storepulse.functions.durations import format_duration, positive_micros, to_micros
from storepulse.functions.hashing import bit_offset
from storepulse.functions.times import period_start, utc_date, format_utc_timestamp
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize(
    ("duration", "micros"),
    [
        ("5 seconds", 5_000_000),
        ("1 hour", 3_600_000_000),
        ("-3 seconds", -3_000_000),
        (" 250 milliseconds ", 250_000),
        (timedelta(days=1, microseconds=1), 86_400_000_001),
    ],
)
def test_converts_duration_to_micros(duration, micros):
    assert to_micros(duration) == micros


@given(st.integers())
def test_format_duration_round_trips(micros):
    assert to_micros(format_duration(micros)) == micros


@pytest.mark.parametrize(
    "duration", ["", "5", 5, "1 month", "1.5 hours", "0 seconds", "-1 day"]
)
def test_positive_micros_rejects_invalid_or_non_positive_duration(duration):
    with pytest.raises(ValueError):
        positive_micros(duration)


def test_time_functions_use_utc_before_and_after_epoch(spark):
    timestamps_df = frame(spark, "ts double", [(-0.5,), (1_709_251_199,)])
    time_exprs = (
        period_start("ts", 60_000_000),
        utc_date("ts").cast("string"),
        format_utc_timestamp("ts"),
    )
    assert collect_sorted_rows(
        timestamps_df.select(*time_exprs).toDF("minute", "date", "text")
    ) == [
        (-60, "1969-12-31", "1969-12-31 23:59:59.5"),
        (1_709_251_140, "2024-02-29", "2024-02-29 23:59:59.0"),
    ]


def compute_reference_hash(number, num_bits, multiplier):
    offset = 0
    for character in str(number):
        offset = (offset * multiplier + ord(character)) % num_bits
    return offset


def test_reference_hash_matches_known_bit_offsets():
    numbers = (42, 543462, 1234567890)
    assert [compute_reference_hash(number, 2**29, 61) for number in numbers] == [
        3222,
        398203944,
        284360217,
    ]


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(2**29, 61), (256, 31), (1, 61), (2**48, 10**12)]
)
def test_bit_offset_hashes_decimal_string(spark, bits, multiplier):
    boundary_values = [10**power + delta for power in range(19) for delta in (-1, 0, 1)]
    numbers = {
        42,
        1234567890,
        2**63 - 1,
        -(2**63),
        *boundary_values,
        *(-n for n in boundary_values),
    }
    ids_df = frame(spark, "id bigint", [(number,) for number in numbers])
    offsets_df = ids_df.withColumn("offset", bit_offset("id", bits, multiplier))
    assert dict(collect_sorted_rows(offsets_df)) == {
        n: compute_reference_hash(n, bits, multiplier) for n in numbers
    }


@pytest.mark.parametrize("bits", [0, -8, 100, 2**29 + 1, 2**60])
def test_bit_offset_rejects_invalid_bitmap_size(bits):
    with pytest.raises(ValueError, match="power of two"):
        bit_offset("id", bits, 61)

import pytest
from pyspark.errors import SparkRuntimeException

from quadbyte import decode_u32be, drop_partial_records, encode_u32be
from tests.helpers import U32_MAX, make_df, collect_sorted

HEX_BY_VALUE = {
    0: "00000000",
    1: "00000001",
    256: "00000100",
    16909060: "01020304",
    2**31 - 1: "7FFFFFFF",
    2**31: "80000000",
    U32_MAX: "FFFFFFFF",
}
VALUES = [*enumerate(HEX_BY_VALUE), (99, None)]
RECORDS = [*enumerate(map(bytes.fromhex, HEX_BY_VALUE.values())), (99, None)]


def test_encode_returns_big_endian_bytes(spark):
    assert (
        collect_sorted(encode_u32be(make_df(spark, VALUES, "idx bigint, value bigint")))
        == RECORDS
    )


def test_decode_is_unsigned_and_big_endian(spark):
    assert (
        collect_sorted(
            decode_u32be(make_df(spark, RECORDS, "idx bigint, record binary"))
        )
        == VALUES
    )


@pytest.mark.parametrize("value", [-1, U32_MAX + 1])
def test_encode_rejects_out_of_range_value(spark, value):
    with pytest.raises(SparkRuntimeException, match=f"{value} does not fit"):
        encode_u32be(make_df(spark, [(value,)], "value bigint")).collect()


@pytest.mark.parametrize("length", [0, 2, 5])
def test_decode_rejects_invalid_record_length(spark, length):
    with pytest.raises(SparkRuntimeException, match=f"has {length} bytes"):
        decode_u32be(make_df(spark, [(bytes(length),)], "record binary")).collect()


def test_decode_rejects_unknown_on_invalid_policy(spark):
    with pytest.raises(ValueError, match="on_invalid"):
        decode_u32be(make_df(spark, [], "record binary"), on_invalid="ignore")


def test_drop_partial_records_keeps_complete_records_including_duplicates(spark):
    rows = [(None,), (b"",), (b"abc",), (b"abcd",), (b"abcd",), (b"abcdefgh",)]
    assert (
        collect_sorted(drop_partial_records(make_df(spark, rows, "record binary")))
        == [(b"abcd",)] * 2
    )

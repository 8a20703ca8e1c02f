"""Tests for mapping IP addresses to CIDR blocks. All addresses are synthetic."""

from pyspark.sql import functions as F

from revscope.history.addresses import get_cidr_blocks
from tests.made_up import make_df

VALID_ADDRESSES = {
    "10.4.7.9": ["10.4/16", "10.4.7/24"],
    "0.0.255.0": ["0.0/16", "0.0.255/24"],
    "2001:0DB8::7": ["2001:db8:0/48", "2001:db8:0:0/64"],
    "1:2:3:00A0:5:6:7:8": ["1:2:3/48", "1:2:3:a0/64"],
    "::2:3:4:5:6:7:8": ["0:2:3/48", "0:2:3:4/64"],
    "::": ["0:0:0/48", "0:0:0:0/64"],
}
INVALID_ADDRESSES = [
    "",
    "1.2.3",
    "1.2.3.256",
    "01.2.3.4",
    "1.2.3.4\n",
    ":::",
    "1::2::3",
    "1:2:3:4::5:6:7:8",
    "12345::",
    "::g",
]


def test_maps_addresses_to_cidr_blocks(spark):
    expected = VALID_ADDRESSES | dict.fromkeys(INVALID_ADDRESSES, ["unreadable"])
    addresses = make_df(spark, "address string", list(zip(expected)))
    assert (
        dict(addresses.select("address", get_cidr_blocks(F.col("address"))).collect())
        == expected
    )

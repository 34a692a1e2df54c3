"""Loading CSV exports whose files differ in column order."""

from __future__ import annotations

import os

import pytest

from marketlake.sources.csv_exports import control_totals, read_export


def _write(folder: str, **files: str) -> str:
    for name, content in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(content)
    return folder


def test_files_are_read_by_their_own_headers(spark, scratch):
    # Made-up sellers with quotes, line breaks, backslashes and outer blanks.
    _write(
        scratch,
        a='seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001," a ""b"" \\",SP\ns1,01001," a ""b"" \\",SP\n',
        b='seller_state,\xa0seller_city ,seller_zip_code_prefix,seller_id\r\nRJ,"x\r\ny,\nz",,s2\r\nNA,"",7,"s3"\r\n',
        c="seller_state,seller_city,seller_zip_code_prefix,seller_id\n",
    )
    sellers = read_export(spark, scratch, "sellers")
    assert sorted(map(tuple, sellers.collect())) == [
        ("s1", 1001, ' a "b" \\', "SP"),
        ("s1", 1001, ' a "b" \\', "SP"),
        ("s2", None, "x\r\ny,\nz", "RJ"),
        ("s3", 7, None, None),
    ]
    assert [tuple(r) for r in control_totals(sellers, "sellers").collect()] == [
        ("sellers", "seller_id", 4, 4, 8, None),
        ("sellers", "seller_zip_code_prefix", 4, 3, 0, 2009.0),
        ("sellers", "seller_city", 4, 3, 23, None),
        ("sellers", "seller_state", 4, 3, 6, None),
    ]


@pytest.mark.parametrize(
    "content, message",
    [
        ("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1x,a,SP\n", "seller_zip_code_prefix is no bigint: 1x"),
        ("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1,a\n", "FAILFAST"),
        ("seller_id,zip,seller_city,seller_state\ns1,1,a,SP\n", "the header is"),
    ],
)
def test_a_damaged_export_fails_the_load(spark, scratch, content, message):
    _write(scratch, a=content)
    with pytest.raises(Exception, match=message):
        read_export(spark, scratch, "sellers").collect()

"""The cleaning policy on small made-up tables, and text normalisation
against Python's own Unicode database."""

from __future__ import annotations

import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from marketlake.functions import text
from marketlake.operators import cleaning


def _python_normalize(s):
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s.lower())
    return "".join(ch for ch in decomposed if ch.isalnum() or ch == "_" or ch.isspace() or regex.match(r"\p{L}|\p{N}", ch))


# Made-up cell texts covering accents, symbols, emoji, CJK and odd spaces.
TEXTS = [
    "São Paulo",
    "ÁRVORE de Natal!!!",
    "cama_mesa_banho",
    "2017-10-02 10:56:33",
    "e481f51cbdc54678b7cc49136f2d6af7",
    "Produto ™ ótimo 👍",
    "straße",
    "北京 市",
    "tab\there\nline",
    "sep\x1cinfo\x85next",
    "   padded   ",
    "",
    "!!!",
    "naïve café, résumé.",
    None,
]


def test_normalize_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(text.normalize("t")).collect()]
    assert got == [_python_normalize(t) for t in TEXTS]


def test_every_ascii_character(spark):
    texts = [f"a{chr(i)}B" for i in range(128)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", text.normalize("t"), text.normalize_ascii("t")).collect()
    assert [tuple(r) for r in rows] == [(t, _python_normalize(t), _python_normalize(t)) for t in texts]


def test_ids_and_dates_are_normalised_without_regular_expressions(spark):
    plan = spark.range(1).select(text.normalize(F.col("id").cast("string")))._jdf.queryExecution().toString()
    assert "regexp_replace" not in plan


def test_clean_table_steps_in_order(spark):
    # Made-up rows: a sentinel, a NaN, nulls, a padded header and two rows
    # that become equal only after normalisation.
    rows = [
        ("A1", "not defined", 1.0, None, "Ótimo!"),
        ("a1", "Not Defined", float("nan"), 5, "otimo"),
        ("b2", None, None, 7, None),
        ("b2", None, None, 7, None),
        ("c3", "card", 4.0, None, "ok"),
    ]
    df = spark.createDataFrame(rows, "id string, kind string, payment_value double, qty long, ` note ` string")
    out = cleaning.clean_table(df)
    assert out.columns == ["id", "kind", "payment_value", "qty", "note"]
    got = sorted(map(tuple, out.collect()), key=repr)
    # payment_value median over 1.0 and 4.0 (NaN and nulls are missing) is 2.5;
    # qty nulls become 0; text nulls and the sentinel become 'desconhecido'.
    want = sorted(
        [
            ("a1", "desconhecido", 1.0, 0, "otimo"),
            ("a1", "not defined", 2.5, 5, "otimo"),
            ("b2", "desconhecido", 2.5, 7, "desconhecido"),
            ("c3", "card", 4.0, 0, "ok"),
        ],
        key=repr,
    )
    assert got == want


def test_clean_rows_refuses_median_columns(spark):
    df = spark.createDataFrame([("x", 1.0)], "id string, payment_value double")
    with pytest.raises(ValueError):
        cleaning.clean_rows(df)

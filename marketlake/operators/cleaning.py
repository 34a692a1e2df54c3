"""The silver cleaning policy as table operators.

``clean_table`` applies, in this order, each step to the previous result:

1. ``sentinel_to_null``  text cells exactly equal to 'not defined' become null;
2. ``fill_median``       nulls in numeric columns named like 'payment' take the
                         column's exact median over all rows (the column turns DOUBLE);
3. ``fill_zero``         nulls in the other numeric columns become 0 (type kept);
4. ``fill_text``         nulls in text columns become 'desconhecido' ("unknown");
5. ``trim_headers``      column names lose outer white space;
6. ``normalize_text``    text cells are lower-cased, NFKD-decomposed and stripped
                         of everything but letters, numbers, '_' and white space;
7. ``drop_duplicates``   rows equal in every column collapse to one.

The order is observable: the sentinel is matched before lower-casing,
medians see repeated rows, and deduplication follows normalisation.  The
normalisation is not idempotent, so a table must be cleaned exactly once.
NaN in a floating column counts as missing, as in the exports' tooling.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import text
from marketlake.functions.quantiles import exact_medians

SENTINEL = "not defined"
UNKNOWN = "desconhecido"


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType)]


def payment_columns(df: DataFrame, marker: str = "payment") -> list[str]:
    """Numeric columns whose name contains ``marker``."""
    return [c for c in numeric_columns(df) if marker in c]


def other_numeric_columns(df: DataFrame, marker: str = "payment") -> list[str]:
    return [c for c in numeric_columns(df) if marker not in c]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes null, so fills treat it as missing."""
    floats = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return _replace(df, {c: F.when(~F.isnan(c), F.col(c)) for c in floats})


def sentinel_to_null(df: DataFrame, values: Iterable[str] = (SENTINEL,)) -> DataFrame:
    """Text cells exactly equal to one of ``values`` become null."""
    vals = list(values)
    return _replace(
        df, {c: F.when(~F.col(c).isin(vals), F.col(c)) for c in string_columns(df)}
    )


def fill_median(df: DataFrame, cols: Iterable[str], medians: dict | None = None) -> DataFrame:
    """Nulls take the column's exact median; the columns become DOUBLE.

    ``medians`` may carry precomputed values; otherwise they are computed by
    distributed selection over ``df`` (all rows, repeats included).  A column
    without any non-null value stays null.
    """
    cols = list(cols)
    if not cols:
        return df
    med = medians if medians is not None else exact_medians(df, cols)
    return _replace(
        df,
        {
            c: F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double"))
            for c in cols
        },
    )


def fill_median_approx(df: DataFrame, cols: Iterable[str], accuracy: int = 10_000) -> DataFrame:
    """Nulls take an approximate median (rank error at most 1/accuracy).

    The fill values come from one ``percentile_approx`` scalar subquery, so
    the plan stays lazy and the sketch is bounded in size.
    """
    cols = list(cols)
    if not cols:
        return df
    doubled = _replace(df, {c: F.col(c).cast("double") for c in cols})
    stats = doubled.agg(
        F.struct(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).alias("m")
    ).scalar()
    return _replace(doubled, {c: F.coalesce(F.col(c), stats[c]) for c in cols})


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Nulls become 0; each column keeps its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _replace(
        df, {c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols}
    )


def fill_text(df: DataFrame, value: str = UNKNOWN, cols: Iterable[str] | None = None) -> DataFrame:
    """Nulls in text columns become ``value``."""
    cols = string_columns(df) if cols is None else list(cols)
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def fill_named(df: DataFrame, values: dict) -> DataFrame:
    """Nulls in the named columns take the given values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _replace(
        df, {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()}
    )


def trim_headers(df: DataFrame) -> DataFrame:
    """Column names lose outer white space; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def normalize_text(
    df: DataFrame, cols: Iterable[str] | None = None, ascii_cols: Iterable[str] = ()
) -> DataFrame:
    """Normalise text cells (see ``marketlake.functions.text``).

    ``ascii_cols`` names columns known to be pure ASCII; they are handled in
    the JVM and skip the Arrow round trip.
    """
    cols = string_columns(df) if cols is None else list(cols)
    ascii_set = set(ascii_cols)
    return _replace(
        df,
        {
            c: text.normalize_ascii(c) if c in ascii_set else text.normalize(c)
            for c in cols
        },
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (map-side combined)."""
    return df.dropDuplicates()


@dataclass(frozen=True)
class CleaningPolicy:
    """Which columns get medians and which get zeros.

    ``median_named_like_payment=True`` is the silver policy.  ``False`` swaps
    the two column sets, which is the policy the project documentation
    describes: medians for ordinary numeric columns, zero for payment ones.
    """

    median_named_like_payment: bool = True
    marker: str = "payment"
    approximate_median: bool = False
    ascii_cols: tuple[str, ...] = ()


SILVER_POLICY = CleaningPolicy()
DOCUMENTED_POLICY = CleaningPolicy(median_named_like_payment=False)


def clean_table(df: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """Apply the seven cleaning steps to any raw table."""
    out = sentinel_to_null(nan_to_null(df))
    named = payment_columns(out, policy.marker)
    others = other_numeric_columns(out, policy.marker)
    median_cols, zero_cols = (named, others) if policy.median_named_like_payment else (others, named)
    if policy.approximate_median:
        out = fill_median_approx(out, median_cols)
    else:
        out = fill_median(out, median_cols)
    out = fill_zero(out, zero_cols)
    out = fill_text(out)
    out = trim_headers(out)
    out = normalize_text(out, ascii_cols=policy.ascii_cols)
    return drop_duplicates(out)


def clean_rows(df: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """The cleaning steps that look at one row at a time (all but the median
    fill and deduplication), for streams whose tables have no column that
    takes a median.  Each output row depends only on its input row."""
    out = sentinel_to_null(nan_to_null(df))
    named = payment_columns(out, policy.marker)
    others = other_numeric_columns(out, policy.marker)
    median_cols, zero_cols = (named, others) if policy.median_named_like_payment else (others, named)
    if median_cols:
        raise ValueError(f"columns {median_cols} need a table-wide median")
    out = fill_text(fill_zero(out, zero_cols))
    return normalize_text(trim_headers(out), ascii_cols=policy.ascii_cols)


def fill_documented_policy(df: DataFrame) -> DataFrame:
    """Clean with the documented fill policy (column sets of steps 2 and 3 swapped)."""
    return clean_table(df, DOCUMENTED_POLICY)


def drop_undefined(df: DataFrame, col: str, values: Iterable[str] = (UNKNOWN, "not_defined")) -> DataFrame:
    """Remove rows whose ``col`` is one of the undefined values (exact match)."""
    return df.where(~F.col(col).isin(list(values)))

"""Text normalisation of the cleaning policy.

A cell is lower-cased, decomposed by Unicode NFKD, and then loses every
character that is not a letter or number (Unicode categories L and N), an
underscore or white space.  White space means what Python's ``str.isspace``
accepts: the Z categories, tab to carriage return, the four information
separators U+001C to U+001F and U+0085.

Spark has no Unicode normalisation built in, so NFKD and the deletion run as
one Arrow-batched UDF on the executors (``pyarrow.compute``: utf8proc for
NFKD, RE2 for the pattern); lower-casing stays in the JVM.  NFKD leaves
ASCII unchanged, so only cells holding a non-ASCII character are sent to
Python; the others (ids, dates, most words) pass a null across and are
normalised by the equivalent ASCII rule in the JVM.  The rule is not
idempotent: ``'™'`` becomes ``'TM'``, which a second pass would lower-case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the normalisation: letters, numbers, '_' and white space.
KEEP_PATTERN = r"[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]"

# The same rule restricted to ASCII text, evaluated in the JVM.
ASCII_DELETE_PATTERN = "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]"

# The ASCII characters that it deletes.  Deleting them one by one takes a
# tenth of the time of a regular expression.
ASCII_DELETED = "".join(c for c in map(chr, range(128)) if not (c.isalnum() or c.isspace() or c == "_"))


# White space as Python's ``str.isspace`` and the normalisation see it.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(c: Column) -> Column:
    """``c`` without outer white space of any kind (``F.trim`` removes blanks
    only)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _make_nfkd_udf():
    # Built inside a factory so the function is shipped by value and the
    # Python workers need nothing but pyarrow.
    import pyarrow as pa
    import pyarrow.compute as pc

    pattern = KEEP_PATTERN

    def nfkd_strip(texts: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(texts, form="NFKD")
        return pc.replace_substring_regex(decomposed, pattern=pattern, replacement="")

    return F.arrow_udf(nfkd_strip, "string")


_NFKD_UDF = None


def _nfkd_udf():
    global _NFKD_UDF
    if _NFKD_UDF is None:
        _NFKD_UDF = _make_nfkd_udf()
    return _NFKD_UDF


_NON_ASCII = "[^\\x00-\\x7F]"


def normalize(col: Column | str) -> Column:
    """Normalise one text column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    wide = _nfkd_udf()(F.when(lowered.rlike(_NON_ASCII), lowered))
    return F.coalesce(wide, F.translate(lowered, ASCII_DELETED, ""))


def normalize_ascii(col: Column | str) -> Column:
    """The same rule for columns known to hold only ASCII text, in the JVM.

    Exact only for ASCII input: non-ASCII characters are deleted instead of
    decomposed.  Use it for columns whose values are guaranteed ASCII.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    return F.when(lowered.rlike(_NON_ASCII), F.regexp_replace(lowered, ASCII_DELETE_PATTERN, "")).otherwise(
        F.translate(lowered, ASCII_DELETED, "")
    )

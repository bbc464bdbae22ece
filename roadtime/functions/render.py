"""Readable record text: ``Label{field=value, ...}`` and trace lines.

Floats print as the shortest plain decimal that reads back as the same 32-bit
float, with at least one digit after the point (30.4, 21.0, 3.7995248).  The text
is built from JVM expressions: the first precision whose text parses back to the
same float wins, which is the shortest round-trip form in plain notation.  Each
candidate is rounded half-to-even, so when two candidates of that length both
read back (an exact tie) the even digit is chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_DECIMALS = 12


def float_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    f = col.cast("float")
    d = f.cast("double")
    # Zero keeps its sign ("-0.0"), which rounding would drop.
    tries = [F.when(f == 0, F.format_string("%.1f", d))]
    for p in range(1, MAX_DECIMALS + 1):
        text = F.format_string(f"%.{p}f", F.bround(d, p))
        tries.append(F.when(text.try_cast("float") == f, text))
    # NaN and infinities never compare equal after a round trip; print them as Spark does.
    return F.when(f.isNull(), F.lit("null")).otherwise(F.coalesce(*tries, _expand_exponent(f.cast("string"))))


def _expand_exponent(text: Column) -> Column:
    """``9.7012335E-6`` as ``0.0000097012335``; other text is returned as it is."""
    m = r"^(-?)([0-9])\.([0-9]+)E-([0-9]+)$"
    sign, lead, frac = (F.regexp_extract(text, m, i) for i in (1, 2, 3))
    zeros = F.regexp_extract(text, m, 4).cast("int") - F.lit(1)
    digits = F.regexp_replace(F.concat(lead, frac), "0+$", "")
    plain = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), zeros), digits)
    return F.when(text.rlike(m), plain).otherwise(text)


def value_text(c: str | Column, dtype: T.DataType) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float_text(col)
    return F.coalesce(col.cast("string"), F.lit("null"))


def record_text(df: DataFrame, label: str, fields: Sequence[str] | None = None) -> Column:
    """``label{f1=v1, f2=v2}`` for the given fields of ``df`` (all columns by default)."""
    names = list(fields) if fields is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = [F.lit(label + "{")]
    for i, name in enumerate(names):
        parts.append(F.lit(("" if i == 0 else ", ") + name + "="))
        parts.append(value_text(name, types[name]))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def render_records(df: DataFrame, label: str = "Joined", fields: Sequence[str] | None = None,
                   out_col: str = "record") -> DataFrame:
    """One ``record`` string per row; label and field names are parameters."""
    return df.select(record_text(df, label, fields).alias(out_col))


def trace_line(event_ms: Column, record: Column) -> Column:
    """``timestamp: <event ms> -- <record>``."""
    return F.concat(F.lit("timestamp: "), event_ms.cast("string"), F.lit(" -- "), record)

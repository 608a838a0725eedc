"""Parsing delivered CSV lines into typed sale rows, with a quarantine.

Input is one row per delivered line: ``(file_name, line_no, line)``.  Every
step is a built-in expression evaluated per line, so parsing is spread over
all partitions like any projection:

* one trailing carriage return is dropped; a line that is empty after trimming
  spaces and tabs is skipped;
* fields are split on commas outside double quotes (a quote toggles the
  quoted state, so an unbalanced quote runs to the end of the line); each field
  is trimmed of spaces and tabs, a quoted field loses its quotes and a doubled
  quote inside becomes one, and an empty field is null;
* a line that is exactly the 21 column names (case ignored) is a header and
  skipped;
* a data line is valid with exactly 21 fields, a 64-bit integer ``id``, a
  ``YYYYMMDDT000000`` date naming a real day, 32-bit integers or nothing in the
  int columns and decimal numbers or nothing in the double columns; otherwise
  it is rejected with the first failing rule: ``field_count``, ``bad_id``,
  ``bad_date`` or ``bad_value``.

Valid lines equal in all 21 typed values are one sale delivered again; the
copy with the smallest ``(file_name, line_no)`` is kept.  That is a grouped
``min`` over the typed values, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.sources.tables import SALE_CSV_COLUMNS

CSV_NAMES = [n for n, _ in SALE_CSV_COLUMNS]
N_FIELDS = len(CSV_NAMES)

# One field up to an unquoted comma, anchored where the previous match ended.
# Possessive, so that a line with very many quotes needs no deeper stack.
_FIELD = r'\G([^",]*+(?:"[^"]*+"[^",]*+)*+),'
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{8}T000000\z"

REASONS = ["field_count", "bad_id", "bad_date", "bad_value"]


def _strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def split_fields(line: Column) -> Column:
    """The raw fields of a line: split on commas outside double quotes."""
    body = F.regexp_replace(line, r"\r\z", "")
    found = F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(_FIELD), 1)
    used = F.aggregate(found, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    rest = F.substring(body, used + 1, 1 << 30)
    # An unbalanced quote leaves text after the last separator: the last field.
    return F.when(used > F.length(body), found).otherwise(F.concat(found, F.array(rest)))


def clean_field(f: Column) -> Column:
    """Trim spaces and tabs, unquote a quoted field, empty -> null."""
    t = _strip_blanks(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
    v = F.when(quoted, inner).otherwise(t)
    return F.when(v == "", F.lit(None)).otherwise(v)


def _fits(v: Column, kind: T.DataType) -> Column:
    """Non-null text that parses as ``kind`` (int, bigint or double)."""
    if isinstance(kind, T.DoubleType):
        return v.rlike(_DECIMAL) & v.try_cast("double").isNotNull()
    return v.rlike(_INT) & v.try_cast(kind.simpleString()).isNotNull()


def tokenized(lines: DataFrame) -> DataFrame:
    """Lines with ``_body`` (text without its trailing carriage return) and
    ``_f`` (the cleaned fields).

    The two values are produced by a generator over a one-element array: a
    generator is a plan boundary that projections are not merged across, so
    the regular-expression split runs once per line, however many later
    expressions read its fields.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.transform(split_fields(F.col("line")), clean_field)
    one = F.array(F.struct(body.alias("_body"), fields.alias("_f")))
    return lines.select("file_name", "line_no", "line", F.inline(one))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: ``status`` is 'skipped', 'valid' or 'rejected',
    ``reason`` the first failing rule of a rejected line, and the 21 typed
    columns are filled for valid lines.

    The work is staged in three projections (fields, decision, typed values) so
    that each expensive expression is computed once per line and referenced,
    not copied into every typed column.
    """
    df = tokenized(lines)
    n = F.size("_f")
    f = [F.get(F.col("_f"), i) for i in range(N_FIELDS)]
    blank = _strip_blanks(F.col("_body")) == ""
    header = (n == N_FIELDS) & F.forall(
        F.arrays_zip(F.col("_f").alias("v"), F.array(*[F.lit(c) for c in CSV_NAMES]).alias("h")),
        lambda z: F.lower(z.getField("v")) == z.getField("h"))
    bad_id = ~_fits(f[0], T.LongType())
    bad_date = ~(f[1].rlike(_DATE) & F.try_to_date(F.substring(f[1], 1, 8), "yyyyMMdd").isNotNull())
    value_ok = [f[i].isNull() | _fits(f[i], t) for i, (_, t) in enumerate(SALE_CSV_COLUMNS) if i >= 2]
    reason = (F.when(n != N_FIELDS, "field_count")
              .when(F.coalesce(bad_id, F.lit(True)), "bad_id")
              .when(F.coalesce(bad_date, F.lit(True)), "bad_date")
              .when(~_all(value_ok), "bad_value"))
    classified = df.select("file_name", "line_no", "line", "_f",
                       F.when(blank | header, "skipped").alias("_skip"), reason.alias("_reason"))
    status = (F.when(F.col("_skip").isNotNull(), "skipped")
              .when(F.col("_reason").isNull(), "valid").otherwise("rejected"))
    classified = classified.select("file_name", "line_no", "line", "_f", status.alias("status"),
                           F.when(status == "rejected", F.col("_reason")).alias("reason"))
    valid = F.col("status") == "valid"
    typed = [F.when(valid, F.get(F.col("_f"), i) if isinstance(t, T.StringType) else F.get(F.col("_f"), i).try_cast(t))
             .alias(name) for i, (name, t) in enumerate(SALE_CSV_COLUMNS)]
    return classified.select("file_name", "line_no", "line", "status", "reason", *typed)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per distinct delivered sale, from its first copy."""
    valid = parsed.where(F.col("status") == "valid")
    first = (valid.groupBy(*CSV_NAMES)
             .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    return first.select(F.col("_first.file_name").alias("file_name"),
                        F.col("_first.line_no").alias("line_no"), *CSV_NAMES)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines, text unchanged, with their reason."""
    return (parsed.where(F.col("status") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def inferred_types(parsed_fields: DataFrame) -> DataFrame:
    """What type inference would give each column: the first of int, bigint,
    double that fits every non-empty value, else string."""
    vals = [F.lower(_strip_blanks(F.get(F.col("_f"), i))) for i in range(N_FIELDS)]
    aggs = []
    for i, v in enumerate(vals):
        present = v.isNotNull() & (v != "")
        aggs += [F.count(F.when(present, 1)).alias(f"n{i}"),
                 F.bool_and(F.when(present, _fits(v, T.IntegerType()))).alias(f"i{i}"),
                 F.bool_and(F.when(present, _fits(v, T.LongType()))).alias(f"l{i}"),
                 F.bool_and(F.when(present, _fits(v, T.DoubleType()))).alias(f"d{i}")]
    wide = parsed_fields.agg(*aggs)

    def kind(i: int) -> Column:
        return (F.when(F.col(f"n{i}") == 0, "string")
                .when(F.col(f"i{i}"), "int").when(F.col(f"l{i}"), "bigint")
                .when(F.col(f"d{i}"), "double").otherwise("string"))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                              kind(i).alias("inferred_type")) for i, c in enumerate(CSV_NAMES)])
    return wide.select(F.inline(rows))


def fields_of_full_lines(lines: DataFrame) -> DataFrame:
    """Cleaned fields of the lines that are neither skipped nor short or long:
    the input of :func:`inferred_types`."""
    parsed = parse_lines(lines)
    full = parsed.where((F.col("status") != "skipped")
                        & F.coalesce(F.col("reason") != "field_count", F.lit(True)))
    return tokenized(full.select("file_name", "line_no", "line")).select("_f")

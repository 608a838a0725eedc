"""Record-level preparation: one row per sale, renovation imputation, zero fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import col, flag

NUMERIC_FEATURE_TYPES = (T.IntegerType, T.DoubleType)


def sale_records(sales: DataFrame, columns: Sequence[str] | None = None,
                 key: str = "sale_id") -> DataFrame:
    """One row per ``key``: repeated deliveries of a sale are identical copies,
    so any copy serves.

    Selecting ``columns`` first keeps the de-duplication shuffle narrow; Spark
    runs it as a partial aggregate before the exchange, so a sale delivered many
    times is collapsed on the map side and never piles up in one task.
    """
    df = sales
    if columns is not None:
        df = sales.select(col(key), *[col(c) for c in columns if c != key])
    return df.dropDuplicates([key])


def with_renovation_flag(records: DataFrame, *, max_from: DataFrame | None = None,
                         price: str = "price", built: str = "yr_built",
                         renovated: str = "yr_renovated",
                         flag_name: str = "IsRenovated") -> DataFrame:
    """Keep priced records, impute unknown renovation years and add the 0/1 flag.

    A null ``renovated`` becomes the greatest ``built`` among priced records (it
    stays null when that is null); 0 means never renovated and is kept.  The
    flag is 1 when ``renovated > built`` with both known, else 0, so an unknown
    year counts as renovated unless the house was built in the latest year.

    ``max_from`` may name the un-deduplicated source: a maximum does not change
    under repeated rows, so it can be taken without the de-duplication shuffle.
    The maximum is fetched first (a scan with a map-side partial maximum) and
    enters the plan as a literal; as a scalar subquery it would be copied into
    every expression that reads the imputed columns once projections collapse.
    """
    source = max_from if max_from is not None else records
    latest = source.where(col(price).isNotNull()).agg(F.max(col(built))).first()[0]
    priced = records.where(col(price).isNotNull())
    return (priced
            .withColumn(renovated, F.coalesce(col(renovated), F.lit(latest).cast("int")))
            .withColumn(flag_name, flag(col(renovated) > col(built))))


def numeric_features(df: DataFrame, target: str | None = None,
                     types: tuple[type, ...] = NUMERIC_FEATURE_TYPES) -> list[str]:
    """Names of the int and double columns, in table order, except ``target``.

    64-bit ids and text columns are not features.
    """
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, types) and f.name != target]


def fill_numeric_zero(df: DataFrame, types: tuple[type, ...] = NUMERIC_FEATURE_TYPES,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Replace null (and NaN) by 0 in every int and double column except those
    in ``keep``; other columns are untouched."""
    cols = set(c for c in numeric_features(df, None, types) if c not in keep)
    if not cols:
        return df
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def filled(name: str):
        c = col(name)
        if isinstance(kinds[name], T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        # coalesce with a literal is known non-null, which later operators use
        return F.coalesce(c, F.lit(0).cast(kinds[name])).alias(name)

    return df.select(*[filled(f.name) if f.name in cols else col(f.name) for f in df.schema.fields])

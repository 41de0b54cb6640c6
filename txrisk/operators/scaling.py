"""Feature vectors and standardisation: assemble, fit statistics, apply them,
and read or write exported statistics documents.

Statistics are 13 (mean, std) pairs: model parameters of fixed size. They are
fitted with one distributed aggregate, brought to the driver and applied as
literal expressions, which keeps scoring inside generated code with no join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import FEATURES

STATS_COLUMNS = ("position", "feature", "mean", "std")
ZERO_STD_MODES = ("zero", "epsilon")
EPSILON_STD = 1e-8

_EXPORT_SCHEMA = "feature_order array<string>, mean array<double>, std array<double>"


def assemble(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """Pack the features into one array<double> in the given order.

    A NULL or NaN feature fails the job rather than being defaulted."""
    cols = [F.col(f).cast("double") for f in features]
    bad = F.lit(False)
    for c in cols:
        bad = bad | c.isNull() | F.isnan(c)
    return df.withColumn(
        out,
        F.when(bad, F.raise_error(F.lit("assemble_features: a model feature is NULL or NaN; fill features first")))
        .otherwise(F.array(*cols)),
    )


def fit_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per-feature mean and sample standard deviation, one row per feature.

    One aggregate pass (partial aggregation on every task), then an unpivot.
    A constant feature has std 0; with one row std is NaN; with no rows the
    job fails."""
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    wide = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.coalesce(F.col(f"s{i}"), F.lit(float("nan"))).alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    checked = F.when(F.col("n") == 0, F.raise_error(F.lit("fit_scaler: no rows to fit"))).otherwise(rows)
    return wide.select(F.explode(checked).alias("r")).select("r.*")


def collect_stats(stats: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Bring the fitted statistics of `features` to the driver, by name."""
    rows = stats.where(F.col("feature").isin(list(features))).select("feature", "mean", "std").distinct().collect()
    return {r["feature"]: (r["mean"], r["std"]) for r in rows}


def standardize_columns(
    stats: Mapping[str, tuple[float, float]],
    features: Sequence[str] = FEATURES,
    zero_std: str = "zero",
) -> list[Column]:
    """(x - mean) / std per feature, matched by name.

    zero_std `zero` maps a feature whose std is exactly 0 to 0; `epsilon`
    divides by 1e-8 instead. Adding 0.0 turns -0.0 into 0.0."""
    if zero_std not in ZERO_STD_MODES:
        raise ValueError(f"zero_std must be one of {ZERO_STD_MODES}")
    missing = [f for f in features if f not in stats]
    if missing:
        raise ValueError(f"statistics lack features: {', '.join(missing)}")
    cols = []
    for f in features:
        mean, std = stats[f]
        x = F.col(f).cast("double")
        if std == 0.0 and zero_std == "zero":
            z = F.lit(0.0)
        else:
            denom = EPSILON_STD if std == 0.0 else std
            z = (x - F.lit(mean)) / F.lit(denom) + F.lit(0.0)
        cols.append(z.alias(f))
    return cols


def standardize(
    df: DataFrame,
    stats: DataFrame | Mapping[str, tuple[float, float]],
    features: Sequence[str] = FEATURES,
    zero_std: str = "zero",
    keep: Sequence[str] = ("transaction_id",),
) -> DataFrame:
    """`keep` columns plus each feature standardised."""
    table = collect_stats(stats, features) if isinstance(stats, DataFrame) else stats
    return df.select(*keep, *standardize_columns(table, features, zero_std))


def read_exports(exports: DataFrame, id_col: str = "export_id", doc_col: str = "doc") -> DataFrame:
    """Exported statistics documents to rows of (id, position, feature, mean, std).

    Each document is one JSON object with parallel arrays feature_order, mean
    and std. A document that does not parse or whose arrays differ in length
    fails the job with an error naming the export."""
    parsed = F.from_json(F.col(doc_col), _EXPORT_SCHEMA, {"allowNonNumericNumbers": "true"})
    d = exports.select(F.col(id_col), parsed.alias("d"))
    ok = (
        F.col("d").isNotNull()
        & F.col("d.feature_order").isNotNull()
        & F.col("d.mean").isNotNull()
        & F.col("d.std").isNotNull()
        & (F.size("d.feature_order") == F.size("d.mean"))
        & (F.size("d.feature_order") == F.size("d.std"))
    )
    zipped = F.arrays_zip(F.col("d.feature_order"), F.col("d.mean"), F.col("d.std"))
    checked = F.when(ok, zipped).otherwise(
        F.raise_error(F.concat(F.lit("scaler export "), F.col(id_col).cast("string"), F.lit(" is malformed")))
    )
    return d.select(F.col(id_col), F.posexplode(checked).alias("position", "z")).select(
        F.col(id_col),
        F.col("position").cast("int").alias("position"),
        F.col("z.feature_order").alias("feature"),
        F.col("z.mean").alias("mean"),
        F.col("z.std").alias("std"),
    )


def export_stats(stats: DataFrame, path: str) -> None:
    """Write statistics as one multi-line JSON document, replacing `path`.

    The document holds feature_order, mean and std as parallel arrays in
    position order; numbers use Spark's shortest round-trip text."""
    ordered = stats.agg(F.sort_array(F.collect_list(F.struct("position", "feature", "mean", "std"))).alias("s"))
    names = F.transform(F.col("s"), lambda r: F.concat(F.lit('"'), r["feature"], F.lit('"')))
    means = F.transform(F.col("s"), lambda r: r["mean"].cast("string"))
    stds = F.transform(F.col("s"), lambda r: r["std"].cast("string"))
    doc = F.concat(
        F.lit('{\n  "feature_order": [\n    '),
        F.array_join(names, ",\n    "),
        F.lit('\n  ],\n  "mean": [\n    '),
        F.array_join(means, ",\n    "),
        F.lit('\n  ],\n  "std": [\n    '),
        F.array_join(stds, ",\n    "),
        F.lit("\n  ]\n}"),
    )
    ordered.select(doc.alias("value")).coalesce(1).write.mode("overwrite").text(path)


def read_exported_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read a document written by `export_stats` back as statistics rows."""
    doc = spark.read.option("multiLine", "true").option("allowNonNumericNumbers", "true").schema(_EXPORT_SCHEMA).json(path)
    zipped = F.arrays_zip("feature_order", "mean", "std")
    return doc.select(F.posexplode(zipped).alias("position", "z")).select(
        F.col("position").cast("int").alias("position"),
        F.col("z.feature_order").alias("feature"),
        F.col("z.mean").alias("mean"),
        F.col("z.std").alias("std"),
    )

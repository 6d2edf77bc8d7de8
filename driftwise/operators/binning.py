"""Quantile cut points, labelled bins and bin assignment.

Exact quantiles are found without gathering a group's values in one task:

1. a quantile sketch per group proposes edges a little below and above each
   wanted quantile;
2. one aggregate counts the values between neighbouring edges, which tells
   between which two each wanted rank lies, however good the edges are;
3. only the distinct values of those intervals are ranked, by running sums in
   up to 1,024 pieces of each interval on top of running sums over the pieces.

The quantile of probability ``p`` over ``N`` values is the smallest value ``v``
with at least ``p * N`` values ``<= v``; ranks are whole numbers throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.text import edge_text

# The nine decile probabilities, 0.1 to 0.9.
DECILES = tuple(Fraction(k, 10) for k in range(1, 10))

# Raise applied to a lone cut so the dominant value falls in the first bin.
SINGLE_CUT_RAISE = 0.001

# Label of a numeric NULL and of NaN.
NULL_LABEL = "Null"
NAN_LABEL = "NaN"

INF = float("inf")

# Pieces of an interval that are ranked in separate tasks.
PIECES = 1024

SPLITS_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("splits", T.ArrayType(T.DoubleType()))]
)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """The columns of ``columns`` whose type is numeric (decimal and small integers included)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if is_numeric(types[c])]


def feature_values(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long table ``keys..., feature, value`` of the values as doubles, NaN as NULL."""
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    long = df.select(*keys, F.inline(F.array(*structs)))
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def _targets(probabilities: Sequence[Fraction]) -> Column:
    """Per probability its place and rank: the smallest rank r >= p * values, at least 1."""
    ranks = [F.expr(f"greatest(1L, ({p.numerator}L * values + {p.denominator - 1}L) div {p.denominator}L)") for p in probabilities]
    return F.array(*[F.struct(F.lit(k).alias("k"), rank.alias("rank")) for k, rank in enumerate(ranks)])


def exact_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[Fraction] = DECILES, accuracy: int = 10_000
) -> DataFrame:
    """Exact quantiles of ``value`` per group: ``keys..., values, quantiles``.

    ``values`` holds the key columns, without NULL, and a double ``value``
    without NaN. NULL values are not counted; a group that has no others gets
    ``values`` 0 and an empty array. The result is computed once and cached.
    """
    keys, probs = list(keys), [Fraction(p) for p in probabilities]
    margin = 3.0 / accuracy
    wanted = sorted({min(1.0, max(0.0, float(p) + side)) for p in probs for side in (-margin, margin)})
    values = values.select(*keys, "value").persist(StorageLevel.MEMORY_AND_DISK)
    sketch = F.percentile_approx("value", wanted, accuracy).alias("_edges")
    # Cached tables have a known size, by which Spark decides whether a join broadcasts them.
    groups = values.groupBy(*keys).agg(F.count("value").alias("values"), sketch).persist()
    groups.count()

    interval = reduce(add, [(F.col("_edges")[i] < F.col("value")).cast("int") for i in range(len(wanted))])
    placed = values.where("value is not null").join(groups, keys).select(*keys, "values", interval.alias("_interval"), "value")
    sizes = placed.groupBy(*keys, "values", "_interval").agg(
        F.count("*").alias("_size"), F.min("value").alias("_low"), F.max("value").alias("_high")
    )
    upto = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_interval"))
    sizes = sizes.withColumn("_before", upto - F.col("_size")).withColumn("_targets", _targets(probs))
    held = F.filter("_targets", lambda t: (t["rank"] > F.col("_before")) & (t["rank"] <= F.col("_before") + F.col("_size")))
    sizes = sizes.withColumn("_targets", held).where(F.size("_targets") > 0).drop("values", "_size").persist()
    sizes.count()

    # Pieces ascend with the value; where infinities leave no number, the value is in the last one.
    share = (F.col("value") - F.col("_low")) / F.nullif(F.col("_high") - F.col("_low"), F.lit(0.0))
    piece = F.when(F.isnan(share), PIECES).otherwise(F.coalesce(F.floor(share * PIECES), F.lit(0))).cast("int")
    inside = placed.join(sizes, [*keys, "_interval"]).groupBy(*keys, "_interval", piece.alias("_piece"), "value")
    inside = inside.agg(F.count("*").alias("_count"), F.first("_before").alias("_before"), F.first("_targets").alias("_targets"))
    pieces = inside.groupBy(*keys, "_interval", "_piece").agg(F.sum("_count").alias("_size"))
    upto = F.sum("_size").over(Window.partitionBy(*keys, "_interval").orderBy("_piece"))
    pieces = pieces.select(*keys, "_interval", "_piece", (upto - F.col("_size")).alias("_earlier"))
    running = F.sum("_count").over(Window.partitionBy(*keys, "_interval", "_piece").orderBy("value"))
    ranked = inside.withColumn("_upto", running).join(pieces, [*keys, "_interval", "_piece"])
    ranked = ranked.withColumn("_upto", F.col("_upto") + F.col("_earlier") + F.col("_before"))
    hit = F.filter("_targets", lambda t: (t["rank"] > F.col("_upto") - F.col("_count")) & (t["rank"] <= F.col("_upto")))
    hits = ranked.select(*keys, "value", F.explode(hit).alias("_hit"))
    found = hits.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_hit.k", "value")))["value"].alias("quantiles"))
    quantiles = F.coalesce("quantiles", F.array().cast("array<double>")).alias("quantiles")
    result = groups.join(found, keys, "left").select(*keys, "values", quantiles).persist()
    result.count()
    for used in (sizes, groups, values):
        used.unpersist()
    return result


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[Fraction] = DECILES,
    relative_error: float = 0.01,
) -> dict[tuple, tuple[int, list[float]]]:
    """Quantiles from one sketch pass, rank error at most ``relative_error * N``."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    rows = (
        values.groupBy(*keys)
        .agg(
            F.count("value").alias("_n"),
            F.percentile_approx("value", [float(p) for p in probabilities], accuracy).alias("_q"),
        )
        .collect()
    )
    return {tuple(r[k] for k in keys): (r["_n"], list(r["_q"] or [])) for r in rows}


def splits_from_cuts(cuts: Iterable[float]) -> list[float]:
    """Deduplicate and sort cuts, border them by infinities, raise a lone cut."""
    inner = sorted(set(cuts))
    if len(inner) == 1:
        inner = [inner[0] + SINGLE_CUT_RAISE]
    return [-INF, *inner, INF]


def quantile_splits(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction] = DECILES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Bin splits ``feature, splits`` of the numeric columns among ``columns``.

    ``relative_error=0`` gives exact quantiles, anything else a sketch with
    that rank error. Non-numeric columns are skipped; a column without values
    gets ``[-Infinity, Infinity]``.
    """
    spark = df.sparkSession
    features = numeric_columns(df, columns)
    if not features:
        return spark.createDataFrame([], SPLITS_SCHEMA)
    values = feature_values(df, features)
    if relative_error == 0:
        found = {r.feature: r.quantiles for r in exact_quantiles(values, ["feature"], probabilities).collect()}
    else:
        approximate = approx_quantiles(values, ["feature"], probabilities, relative_error)
        found = {f: cuts for (f,), (_, cuts) in approximate.items()}
    rows = [(f, splits_from_cuts(found.get(f, []))) for f in features]
    return spark.createDataFrame(rows, SPLITS_SCHEMA)


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[Fraction] = DECILES,
) -> DataFrame:
    """Exact quantiles ``keys..., feature, values, quantiles`` per group and numeric column.

    Quantiles are listed in probability order and not deduplicated; a group
    whose column has no values gets an empty array and ``values`` 0.
    """
    features = numeric_columns(df, columns)
    return exact_quantiles(feature_values(df, features, keys), [*keys, "feature"], probabilities)


def bin_ranges(splits: DataFrame) -> DataFrame:
    """Labelled bins ``feature, bin, lower, upper, class_label`` from bin splits.

    Labels look like ``c0:(-Infinity,10.0)`` and ``c1:[10.0,20.25)``; edges are
    rounded only in the label, and the index keeps labels distinct.
    """
    order = Window.partitionBy("feature").orderBy("bin")
    edges = splits.select("feature", F.posexplode("splits").alias("bin", "lower"))
    ranges = edges.withColumn("upper", F.lead("lower").over(order)).where(F.col("upper").isNotNull())
    label = F.concat(
        F.lit("c"),
        F.col("bin").cast("string"),
        F.lit(":"),
        F.when(F.col("lower") == F.lit(-INF), F.lit("(")).otherwise(F.lit("[")),
        edge_text("lower"),
        F.lit(","),
        edge_text("upper"),
        F.lit(")"),
    )
    return ranges.select(
        "feature", F.col("bin").cast("int").alias("bin"), "lower", "upper", label.alias("class_label")
    )


# Labelled bins already built in this process, by their cut points (labels depend on nothing else).
_BINS_BY_SPLITS: dict[tuple, dict] = {}


@dataclass(frozen=True)
class Bin:
    index: int
    lower: float
    upper: float
    label: str


class Binning:
    """Bins of each numeric feature, turned into literal ``CASE`` expressions.

    The bins are a few rows per feature, collected once; every row is then
    binned by generated code, with no join and no Python.
    """

    def __init__(self, bins: dict[str, list[Bin]]):
        self.bins = bins

    @classmethod
    def from_splits(cls, splits: DataFrame) -> Binning:
        rows = tuple(sorted((r.feature, tuple(r.splits)) for r in splits.collect()))
        if rows not in _BINS_BY_SPLITS:
            local = splits.sparkSession.createDataFrame([(f, list(s)) for f, s in rows], SPLITS_SCHEMA)
            bins: dict[str, list[Bin]] = {}
            for r in bin_ranges(local).orderBy("feature", "bin").collect():
                bins.setdefault(r.feature, []).append(Bin(r.bin, r.lower, r.upper, r.class_label))
            _BINS_BY_SPLITS[rows] = bins
        return cls(_BINS_BY_SPLITS[rows])

    def features(self) -> list[str]:
        return list(self.bins)

    def _bins(self, feature: str) -> list[Bin]:
        if feature not in self.bins:
            raise ValueError(f"no splits for numeric feature {feature!r}")
        return self.bins[feature]

    def bin_of(self, feature: str, c: Column | None = None) -> Column:
        """Bin index: ``lower <= v < upper``, the last bin holding +Infinity, NaN the extra bin ``k``."""
        bins = self._bins(feature)
        v = (F.col(feature) if c is None else c).cast("double")
        expr = F.when(v.isNull(), F.lit(None).cast("int")).when(F.isnan(v), F.lit(len(bins)))
        for b in bins[:-1]:
            expr = expr.when(v < F.lit(b.upper), F.lit(b.index))
        return expr.otherwise(F.lit(bins[-1].index)).cast("int")

    def label_of(self, feature: str, c: Column | None = None) -> Column:
        """Class label: the bin's label, ``'Null'`` for NULL and ``'NaN'`` for NaN."""
        bins = self._bins(feature)
        v = (F.col(feature) if c is None else c).cast("double")
        expr = F.when(v.isNull(), F.lit(NULL_LABEL)).when(F.isnan(v), F.lit(NAN_LABEL))
        for b in bins[:-1]:
            expr = expr.when(v < F.lit(b.upper), F.lit(b.label))
        return expr.otherwise(F.lit(bins[-1].label))


def bucketize(df: DataFrame, binning: Binning, features: Sequence[str] | None = None) -> DataFrame:
    """The input plus ``<feature>_bin`` and ``<feature>_class`` for each binned feature."""
    features = list(features) if features is not None else binning.features()
    cols = {}
    for f in features:
        cols[f"{f}_bin"] = binning.bin_of(f)
        cols[f"{f}_class"] = binning.label_of(f)
    return df.withColumns(cols)


def bucketize_long(
    df: DataFrame, binning: Binning, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and feature: ``keep..., feature, value, bin, class_label``."""
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            binning.bin_of(f).alias("bin"),
            binning.label_of(f).alias("class_label"),
        )
        for f in features
    ]
    return df.select(*keep, F.inline(F.array(*structs)))

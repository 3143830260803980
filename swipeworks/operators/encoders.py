"""Fitted encoders and outlier scores.

Every encoder follows the same shape: ``fit(train)`` aggregates training
rows only and returns a fitted object whose ``transform(df)`` left-joins the
statistics to any table (training, held-out or a live feed) without changing
its row count.  Statistics never see the rows being scored, so the same
fitted object gives the same answer for a row whatever else is scored with
it.  ``fit(df).transform(df)`` is the in-frame variant used by the studies.

Inputs are expected to carry the typed columns of
:mod:`swipeworks.sources.transactions` plus ``ts`` (the parsed time) where a
time is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeworks.functions.time import daypart_code
from swipeworks.operators.lookup import Lookup, scalars
from swipeworks.operators.ranks import exact_median, exact_quantiles


def _div(num: Column, den: Column) -> Column:
    """Division that is NULL for a NULL or zero divisor (never raises)."""
    return F.try_divide(num, F.when(den != 0, den))


# ---------------------------------------------------------------- imputers

class MeanImputer:
    """Fill missing values with training means (cast to double)."""

    def __init__(self, cols=("lat", "long", "merch_lat", "merch_long", "city_pop")):
        self.cols = list(cols)

    def fit(self, train: DataFrame) -> "FittedMeanImputer":
        means = scalars(train, **{c: F.avg(F.col(c).cast("double")) for c in self.cols})
        return FittedMeanImputer(means)


class FittedMeanImputer:
    def __init__(self, means: dict):
        self.means = means

    def columns(self) -> dict[str, Column]:
        return {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
                for c, m in self.means.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


class MedianImputer:
    """Fill a missing value with the exact training median, or a default.

    The default also replaces a median of exactly 0, as an unusable value.
    """

    def __init__(self, col: str = "age", default: float = 40.0):
        self.col = col
        self.default = default

    def fit(self, train: DataFrame) -> "FittedMedianImputer":
        m = exact_median(train, F.col(self.col))
        if m is None or m == 0:
            m = self.default
        return FittedMedianImputer(self.col, float(m))


class FittedMedianImputer:
    def __init__(self, col: str, value: float):
        self.col = col
        self.value = value

    def column(self) -> Column:
        return F.coalesce(F.col(self.col), F.lit(self.value))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.col, self.column())


class EpochMedianImputer:
    """Epoch seconds from the parsed time; missing times take the training median."""

    def fit(self, train: DataFrame, epoch: Column) -> float:
        m = exact_median(train, epoch)
        return 0.0 if m is None else float(m)


# ---------------------------------------------------------------- codes

class OrdinalEncoder:
    """Zero-based codes in ascending code-point order of training values.

    Values unseen in training, and NULL, get a NULL code.  The sort covers
    distinct values only (a vocabulary), never raw rows.
    """

    def __init__(self, cols=("category", "job", "state", "merchant"), suffix: str = "_code"):
        self.cols = list(cols)
        self.suffix = suffix

    def fit(self, train: DataFrame) -> "FittedOrdinalEncoder":
        from pyspark.sql import Window
        lookups = {}
        for c in self.cols:
            vocab = train.select(c).where(F.col(c).isNotNull()).distinct()
            coded = vocab.withColumn(
                c + self.suffix,
                (F.row_number().over(Window.orderBy(F.col(c))) - 1).cast("int"))
            lookups[c] = Lookup(coded, [c])
        return FittedOrdinalEncoder(lookups)


class FittedOrdinalEncoder:
    def __init__(self, lookups: dict[str, Lookup]):
        self.lookups = lookups

    def transform(self, df: DataFrame) -> DataFrame:
        for lk in self.lookups.values():
            df = lk.attach(df)
        return df


class CountEncoder:
    """Training row count per key value; NULL is a value; unseen gives 0."""

    def __init__(self, key: str, out: str):
        self.key, self.out = key, out

    def fit(self, train: DataFrame) -> "FittedColumnLookup":
        counts = train.groupBy(self.key).agg(F.count(F.lit(1)).alias(self.out))
        return FittedColumnLookup(Lookup(counts, [self.key], null_safe=True),
                                  {self.out: F.coalesce(F.col(self.out), F.lit(0).cast("bigint"))})


class FrequencyEncoder:
    """Share of all training rows per key value; NULL is a value; unseen is NULL."""

    def __init__(self, key: str, out: str):
        self.key, self.out = key, out

    def fit(self, train: DataFrame) -> "FittedColumnLookup":
        counts = train.groupBy(self.key).agg(F.count(F.lit(1)).alias("__n"))
        total = scalars(train, n=F.count(F.lit(1)))["n"]
        shares = counts.select(self.key, (F.col("__n") / F.lit(float(total))).alias(self.out))
        return FittedColumnLookup(Lookup(shares, [self.key], null_safe=True))


class MeanEncoder:
    """Mean of ``value`` per key value; NULL keys are left out of the fit."""

    def __init__(self, key: str, out: str, value: str = "amt"):
        self.key, self.out, self.value = key, out, value

    def fit(self, train: DataFrame) -> "FittedColumnLookup":
        means = (train.where(F.col(self.key).isNotNull())
                 .groupBy(self.key).agg(F.avg(self.value).alias(self.out)))
        return FittedColumnLookup(Lookup(means, [self.key]))


class FittedColumnLookup:
    """A lookup plus optional post-join expressions (fallbacks)."""

    def __init__(self, lookup: Lookup, finish: dict[str, Column] | None = None):
        self.lookup = lookup
        self.finish = finish or {}

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.lookup.attach(df)
        return out.withColumns(self.finish) if self.finish else out


# ---------------------------------------------------------------- moments

class CategoryMoments:
    """Category mean and sample deviation with global fallbacks.

    Unseen category: the global mean and deviation.  A category with one
    row or zero deviation: the global deviation.  Never NULL after fitting.
    """

    def __init__(self, key: str = "category", value: str = "amt",
                 mean_out: str = "category_mean_amt", std_out: str = "category_std_amt"):
        self.key, self.value, self.mean_out, self.std_out = key, value, mean_out, std_out

    def fit(self, train: DataFrame) -> "FittedColumnLookup":
        g = scalars(train, m=F.avg(self.value), s=F.stddev_samp(self.value))
        if g["m"] is None:
            raise ValueError("cannot fit category moments on an empty table")
        gm = float(g["m"])
        gs = float(g["s"]) if g["s"] is not None else None
        stats = (train.groupBy(self.key)
                 .agg(F.avg(self.value).alias("__m"), F.stddev_samp(self.value).alias("__s")))
        finish = {
            self.mean_out: F.coalesce(F.col("__m"), F.lit(gm)),
            self.std_out: F.coalesce(F.when(F.col("__s") != 0, F.col("__s")),
                                     F.lit(gs).cast("double")),
        }
        return _Dropping(FittedColumnLookup(Lookup(stats, [self.key]), finish), ["__m", "__s"])


class _Dropping:
    def __init__(self, inner, drop):
        self.inner, self.drop = inner, drop

    def transform(self, df: DataFrame) -> DataFrame:
        return self.inner.transform(df).drop(*self.drop)


class SegmentMonthMean:
    """Mean of ``value`` per calendar month over rows of one segment.

    The lookup is keyed by month only, so every row of that month gets the
    segment's mean whatever its own category; months without segment rows,
    and rows without a time, get NULL.
    """

    def __init__(self, category: str = "travel", out: str = "travel_month_mean",
                 value: str = "amt", ts: str = "ts"):
        self.category, self.out, self.value, self.ts = category, out, value, ts

    def fit(self, train: DataFrame) -> "FittedColumnLookup":
        means = (train.where((F.col("category") == self.category) & F.col(self.ts).isNotNull())
                 .groupBy(F.month(self.ts).alias("__month"))
                 .agg(F.avg(self.value).alias(self.out)))
        return _MonthLookup(Lookup(means, ["__month"]), self.ts)


class _MonthLookup:
    def __init__(self, lookup: Lookup, ts: str):
        self.lookup, self.ts = lookup, ts

    def transform(self, df: DataFrame) -> DataFrame:
        return self.lookup.attach(df.withColumn("__month", F.month(self.ts))).drop("__month")


def hash_fold(key="trans_num", k: int = 5, salt: str = "k") -> Column:
    """Fold index from the first eight hex digits of md5(salt + ':' + key)."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt + ":"), F.col(key))), 1, 8), 16, 10)
    return (h.cast("bigint") % F.lit(k)).cast("int")


class OutOfFoldMean:
    """Out-of-fold per-key mean for training rows, full mean for scoring rows.

    A training row gets the mean of its key over the other folds; a scoring
    row the mean over all training rows of its key; either falls back to the
    global training mean.  One shuffle computes per (key, fold) sums and
    counts; the out-of-fold value is (total - own fold) / (count - own fold).
    """

    def __init__(self, key: str = "cc_num", value: str = "amt", out: str = "cust_mean_amt",
                 k: int = 5, fold_col: str | None = None):
        self.key, self.value, self.out, self.k, self.fold_col = key, value, out, k, fold_col

    def _fold(self) -> Column:
        return F.col(self.fold_col) if self.fold_col else hash_fold("trans_num", self.k)

    def fit(self, train: DataFrame) -> "FittedOutOfFoldMean":
        g = scalars(train, m=F.avg(self.value))["m"]
        by_fold = (train.groupBy(self.key, self._fold().alias("__fold"))
                   .agg(F.sum(self.value).alias("__fs"), F.count(self.value).alias("__fn")))
        by_fold = Lookup(by_fold, [self.key, "__fold"])
        totals = (by_fold.table.groupBy(self.key)
                  .agg(F.sum("__fs").alias("__ts"), F.sum("__fn").alias("__tn")))
        totals = Lookup(totals, [self.key])
        return FittedOutOfFoldMean(self, by_fold, totals, float(g) if g is not None else None)


class FittedOutOfFoldMean:
    def __init__(self, spec: OutOfFoldMean, by_fold: Lookup, totals: Lookup, global_mean):
        self.spec, self.by_fold, self.totals, self.global_mean = spec, by_fold, totals, global_mean

    def transform_training(self, train: DataFrame) -> DataFrame:
        """Out-of-fold values for the rows the encoder was fitted on."""
        s = self.spec
        df = train.withColumn("__fold", s._fold())
        df = self.totals.attach(self.by_fold.attach(df))
        oof = _div(F.col("__ts") - F.col("__fs"), (F.col("__tn") - F.col("__fn")).cast("double"))
        return (df.withColumn(s.out, F.coalesce(oof, F.lit(self.global_mean)))
                .drop("__fold", "__fs", "__fn", "__ts", "__tn"))

    def transform(self, df: DataFrame) -> DataFrame:
        s = self.spec
        out = self.totals.attach(df)
        full = _div(F.col("__ts"), F.col("__tn").cast("double"))
        return out.withColumn(s.out, F.coalesce(full, F.lit(self.global_mean))).drop("__ts", "__tn")


# ---------------------------------------------------------------- ratios, z-scores

class GroupRatio:
    """Value over its group's training mean and exact median; NULL if unseen or 0."""

    def __init__(self, keys, mean_out: str, median_out: str, value: str = "amt"):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.mean_out, self.median_out, self.value = mean_out, median_out, value

    def fit(self, train: DataFrame, key_cols: dict[str, Column] | None = None) -> "FittedGroupRatio":
        src = train.withColumns(key_cols) if key_cols else train
        values = src.select(*self.keys, F.col(self.value).cast("double").alias("v")).dropna()
        medians = exact_quantiles(values, [0.5], self.keys).select(*self.keys, F.col("q").alias("__gmed"))
        stats = values.groupBy(*self.keys).agg(F.avg("v").alias("__gm")).join(medians, self.keys)
        return FittedGroupRatio(self, Lookup(stats, self.keys), key_cols)


class FittedGroupRatio:
    def __init__(self, spec: GroupRatio, lookup: Lookup, key_cols):
        self.spec, self.lookup, self.key_cols = spec, lookup, key_cols

    def transform(self, df: DataFrame) -> DataFrame:
        s = self.spec
        extra = [k for k in (self.key_cols or {}) if k not in df.columns]
        src = df.withColumns({k: self.key_cols[k] for k in extra}) if extra else df
        out = self.lookup.attach(src)
        v = F.col(s.value)
        return (out.withColumn(s.mean_out, _div(v, F.col("__gm")))
                .withColumn(s.median_out, _div(v, F.col("__gmed")))
                .drop("__gm", "__gmed", *extra))


def daypart_key(ts: str = "ts") -> dict[str, Column]:
    return {"__daypart": daypart_code(F.hour(ts))}


class GroupZScore:
    """Z-score within the group and a strict |z| > threshold flag.

    z is NULL for an unseen group or a NULL/zero deviation; the flag is then 0.
    """

    def __init__(self, key: str = "category", value: str = "amt", out: str = "amt_z_cat",
                 flag_out: str = "amt_outlier_cat", threshold: float = 3.0):
        self.key, self.value, self.out, self.flag_out, self.threshold = key, value, out, flag_out, threshold

    def fit(self, train: DataFrame) -> "FittedGroupZScore":
        stats = (train.groupBy(self.key)
                 .agg(F.avg(self.value).alias("__zm"), F.stddev_samp(self.value).alias("__zs")))
        return FittedGroupZScore(self, Lookup(stats, [self.key]))


class FittedGroupZScore:
    def __init__(self, spec: GroupZScore, lookup: Lookup):
        self.spec, self.lookup = spec, lookup

    def transform(self, df: DataFrame) -> DataFrame:
        s = self.spec
        out = self.lookup.attach(df)
        z = _div(F.col(s.value) - F.col("__zm"), F.col("__zs"))
        return (out.withColumn(s.out, z)
                .withColumn(s.flag_out, F.when(F.abs(F.col(s.out)) > s.threshold, 1).otherwise(0))
                .drop("__zm", "__zs"))


class GlobalZScore:
    """Z-score against all training values; a zero or undefined deviation is 1."""

    def __init__(self, value: str = "amt", out: str = "amt_z", flag_out: str = "amt_outlier",
                 threshold: float = 3.0):
        self.value, self.out, self.flag_out, self.threshold = value, out, flag_out, threshold

    def fit(self, train: DataFrame) -> "FittedGlobalZScore":
        g = scalars(train, m=F.avg(self.value), s=F.stddev_samp(self.value))
        if g["m"] is None:
            raise ValueError("cannot fit a z-score on an empty table")
        sd = g["s"] if g["s"] not in (None, 0.0) else 1.0
        return FittedGlobalZScore(self, float(g["m"]), float(sd))


class FittedGlobalZScore:
    def __init__(self, spec: GlobalZScore, mean: float, sd: float):
        self.spec, self.mean, self.sd = spec, mean, sd

    def columns(self) -> dict[str, Column]:
        s = self.spec
        z = (F.col(s.value) - F.lit(self.mean)) / F.lit(self.sd)
        return {s.out: z, s.flag_out: F.when(F.abs(z) > s.threshold, 1).otherwise(0)}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


class RobustZScore:
    """0.6745 (x - median) / MAD with a strict |z| > 3.5 flag; MAD 0 becomes 1.

    Both medians are exact and interpolating; the second pass needs the
    first median, so fitting takes two aggregations.
    """

    def __init__(self, value: str = "amt", out: str = "amt_z_robust",
                 flag_out: str = "amt_outlier_robust", threshold: float = 3.5):
        self.value, self.out, self.flag_out, self.threshold = value, out, flag_out, threshold

    def fit(self, train: DataFrame) -> "FittedRobustZScore":
        m = exact_median(train, F.col(self.value))
        if m is None:
            raise ValueError("cannot fit a robust z-score on an empty table")
        mad = exact_median(train, F.abs(F.col(self.value) - F.lit(m)))
        mad = mad if mad not in (None, 0.0) else 1.0
        return FittedRobustZScore(self, float(m), float(mad))


class FittedRobustZScore:
    def __init__(self, spec: RobustZScore, median: float, mad: float):
        self.spec, self.median, self.mad = spec, median, mad

    def columns(self) -> dict[str, Column]:
        s = self.spec
        z = F.lit(0.6745) * (F.col(s.value) - F.lit(self.median)) / F.lit(self.mad)
        return {s.out: z, s.flag_out: F.when(F.abs(z) > s.threshold, 1).otherwise(0)}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())

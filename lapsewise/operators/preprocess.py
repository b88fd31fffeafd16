"""Feature preparation for churn models: imputation, scaling, one-hot slots, design matrix.

All statistics are *fitted* on one set of rows (the training customers) and
*applied* to any rows, so a fold or a hold-out never leaks into the fit.

* numeric features: missing values take the fitted **exact** median (the mean of
  the two middle values for an even count); a feature missing everywhere is
  dropped; values are then centred and divided by the population standard
  deviation (by 1 when that is 0);
* categorical features: missing values take the fitted mode (ties to the smallest
  value), booleans read as the text ``False``/``True``; each feature gets one slot
  per fitted value in code-point order, and a value unseen in fitting gets none.

Exact medians are found without collecting a column anywhere: values are
counted per (feature, distinct value), running counts come from the bucketed
:func:`lapsewise.operators.running.running_totals`, and the middle ranks are
looked up in that table. Only the fitted numbers (a few per feature) reach the
driver. Inputs should be deterministic (stored or checkpointed), since the fit
reads them in several passes.

The categories themselves stay in a stored table with one row per slot. Rows get their slots by
joining it, so a feature may have any number of categories; Spark broadcasts the table while it is
below the session's broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewise.operators.running import running_totals
from lapsewise.operators.snapshot import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewise.session import new_run_folder

# Numeric columns that describe a row but are no features.
NOT_FEATURES = ("Customer_ID", "churn", "churn_cutoff_anchor", "lookahead_rows", "horizon_days", "fold", "weight")


def as_category(c: Column, dtype: str) -> Column:
    """Categorical value as text; booleans become 'False' / 'True'."""
    if dtype == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def _long(df: DataFrame, columns: list[str], value: str = "value", cast: str = "double") -> DataFrame:
    """(key columns..., feature, value) rows, one per input row and column."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(cast).alias(value)) for c in columns]
    return df.select(F.inline(F.array(*structs)))


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: median of non-null values (interpolated) and count of nulls.

    Columns: feature, median (NULL when all values are null), filled.
    """
    long = _long(df, columns)
    nulls = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).cast("bigint").alias("filled"))
    counts = (long.where(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    cum = running_totals(counts, ["value"], ["n"], ["feature"])
    total = counts.groupBy("feature").agg(F.sum("n").alias("_total"))
    cum = cum.join(total, "feature")
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    mids = cum.groupBy("feature").agg(
        F.min(F.when(F.col("n_cum") >= lo, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("n_cum") >= hi, F.col("value"))).alias("_hi"))
    out = nulls.join(mids, "feature", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    return out.select("feature", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"), "filled").orderBy(order)


def modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: most frequent non-null text value (ties to the smallest) and nulls."""
    dtypes = dict(df.dtypes)
    structs = [F.struct(F.lit(c).alias("feature"), as_category(F.col(c), dtypes[c]).alias("value"))
               for c in columns]
    long = df.select(F.inline(F.array(*structs)))
    nulls = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).cast("bigint").alias("filled"))
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("feature").agg(
        F.min(F.struct((-F.col("n")).alias("_neg"), F.col("value").alias("_v"))).alias("_b"))
    out = nulls.join(best, "feature", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    return out.select("feature", F.col("_b._v").alias("mode"), "filled").orderBy(order)


@dataclass
class FittedPreprocessor:
    """Fitted preparation: fill values, centring, scaling and category slots.

    The slots are the rows stored in ``slots_path``, sorted over its parts; ``slot_counts`` holds how
    many each feature has and ``rows_before`` how many rows lie before each part.
    """

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    fill_modes: dict[str, str] = field(default_factory=dict)
    slot_counts: dict[str, int] = field(default_factory=dict)
    slots_path: str | None = None
    rows_before: list[int] = field(default_factory=list)
    input_types: dict[str, str] = field(default_factory=dict)

    @property
    def kept_numeric(self) -> list[str]:
        return [c for c in self.numeric if c in self.medians]

    @property
    def kept_categorical(self) -> list[str]:
        return [c for c in self.categorical if c in self.fill_modes]

    @property
    def width(self) -> int:
        """Positions of the design vector."""
        return len(self.kept_numeric) + sum(self.slot_counts.values())

    def slots(self, spark: SparkSession) -> DataFrame:
        """(feature, category, slot, slots, position, name) for every one-hot slot."""
        columns = "feature string, category string, part int, row bigint"
        rows = spark.read.schema(columns).parquet(self.slots_path) if self.slots_path else spark.createDataFrame([], columns)
        first = dict(zip(self.slot_counts, accumulate(self.slot_counts.values(), initial=0)))
        index = F.col("row") + F.get(F.lit(self.rows_before or [0]), F.col("part"))

        def of_feature(numbers: dict[str, int]) -> Column:
            return F.coalesce(*[F.when(F.col("feature") == c, n) for c, n in numbers.items()], F.lit(0))

        return rows.select("feature", "category", (index - of_feature(first)).cast("int").alias("slot"),
                           of_feature(self.slot_counts).cast("int").alias("slots"),
                           (index + len(self.kept_numeric)).cast("int").alias("position"),
                           F.concat("feature", F.lit("="), "category").alias("name"))

    def names(self, spark: SparkSession) -> DataFrame:
        """(position, name) of every position of the design vector."""
        numeric = spark.createDataFrame(list(enumerate(self.kept_numeric)), "position int, name string")
        return numeric.union(self.slots(spark).select("position", "name"))

    def filled(self, df: DataFrame) -> DataFrame:
        """Numerics median-filled and scaled; categoricals mode-filled as text."""
        present = set(df.columns)
        cols = []
        for c in [c for c in self.kept_numeric if c in present]:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            cols.append(((x - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c))
        for c in [c for c in self.kept_categorical if c in present]:
            text = as_category(F.col(c), self.input_types.get(c, "string"))
            cols.append(F.coalesce(text, F.lit(self.fill_modes[c])).alias(c))
        others = [c for c in df.columns if c not in self.kept_numeric and c not in self.kept_categorical]
        return df.select(*others, *cols)

    def with_slots(self, filled: DataFrame) -> DataFrame:
        """Add ``_<feature>_slot``, from 0; values unseen in fitting get the number of slots."""
        slots = self.slots(filled.sparkSession)
        for c in self.kept_categorical:
            known = slots.where(F.col("feature") == c).select(F.col("category").alias("_category"), F.col("slot").alias("_slot"))
            filled = filled.join(known, F.col(c) == F.col("_category"), "left").withColumn(
                f"_{c}_slot", F.coalesce("_slot", F.lit(self.slot_counts[c])).cast("double")).drop("_category", "_slot")
        return filled

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the design vector ``output``: scaled numerics, then one-hot slots."""
        idx = {c: f"_{c}_slot" for c in self.kept_categorical}
        vec = {c: f"_{c}_vec" for c in self.kept_categorical}
        indexed = self.with_slots(self.filled(df))
        if self.kept_categorical:
            # One more category than fitted slots; dropLast removes it, so unseen -> zeros.
            sizes = {c: self.slot_counts[c] + 1 for c in self.kept_categorical}
            encoder = OneHotEncoder(inputCols=[idx[c] for c in self.kept_categorical],
                                    outputCols=[vec[c] for c in self.kept_categorical],
                                    dropLast=True, handleInvalid="error")
            indexed = _with_sizes(indexed, idx, sizes)
            indexed = encoder.fit(indexed.limit(0)).transform(indexed)
        assembler = VectorAssembler(inputCols=self.kept_numeric + [vec[c] for c in self.kept_categorical],
                                    outputCol=output)
        out = assembler.transform(indexed)
        return out.drop(*idx.values(), *vec.values())


def _with_sizes(df: DataFrame, idx: dict[str, str], sizes: dict[str, int]) -> DataFrame:
    """Attach nominal-attribute metadata so the encoder knows each slot count without a pass."""
    for c, name in idx.items():
        meta = {"ml_attr": {"type": "nominal", "num_vals": sizes[c], "name": name}}
        df = df.withColumn(name, F.col(name).alias(name, metadata=meta))
    return df


def numeric_features(rows: DataFrame) -> list[str]:
    """Numeric columns that are features: the snapshot's own first, then added ones."""
    added = [f.name for f in rows.schema if isinstance(f.dataType, NumericType)
             and f.name not in {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *NOT_FEATURES}]
    return [c for c in NUMERIC_FEATURES if c in rows.columns] + added


def fit_preprocessor(train: DataFrame, numeric: list[str] | None = None,
                     categorical: list[str] | None = None) -> FittedPreprocessor:
    """Fit fill values, centring, scaling and slots on ``train``.

    By default every numeric column is a feature, but for keys, labels and split columns.
    Only per-feature numbers reach the driver: one median, mean and deviation per
    numeric feature, one mode and the number of slots per categorical feature.
    """
    categorical = [c for c in (CATEGORICAL_FEATURES if categorical is None else categorical) if c in train.columns]
    numeric = numeric_features(train) if numeric is None else [c for c in numeric if c in train.columns]
    dtypes = dict(train.dtypes)
    fitted = FittedPreprocessor(numeric, categorical,
                                input_types={c: dtypes[c] for c in categorical})
    if numeric:
        for r in exact_medians(train, numeric).collect():
            if r["median"] is not None:
                fitted.medians[r["feature"]] = float(r["median"])
        kept = fitted.kept_numeric
        if kept:
            filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fitted.medians[c])).alias(c)
                                    for c in kept])
            stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in kept],
                               *[F.stddev_pop(c).alias(f"s_{c}") for c in kept]).first()
            for c in kept:
                fitted.means[c] = float(stats[f"m_{c}"])
                sd = float(stats[f"s_{c}"] or 0.0)
                fitted.scales[c] = sd if sd > 0 else 1.0
    if categorical:
        for r in modes(train, categorical).collect():
            if r["mode"] is not None:
                fitted.fill_modes[r["feature"]] = r["mode"]
        store_slots(train, fitted)
    return fitted


def long_categories(df: DataFrame, fitted: FittedPreprocessor, *keys: str) -> DataFrame:
    """(keys, feature, category) rows: the filled value of every kept categorical feature."""
    cats = fitted.kept_categorical
    if not cats:
        return df.select(*keys, F.lit("").alias("feature"), F.lit("").alias("category")).where(F.lit(False))
    return fitted.filled(df.select(*keys, *cats)).select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in cats])))


def store_slots(train: DataFrame, fitted: FittedPreprocessor) -> None:
    """Store the distinct filled values, sorted by feature and code point, as the slots of ``fitted``.

    The sort is spread over tasks. Each row keeps its task and its place there; with the rows
    counted per task, that is its place in the whole order.
    """
    cats = fitted.kept_categorical
    if not cats:
        return
    spark = train.sparkSession
    place = F.array_position(F.array(*[F.lit(c) for c in cats]), F.col("feature"))
    fitted.slots_path = new_run_folder(spark, "category-slots")
    long_categories(train, fitted).distinct().orderBy(place, "category").select(
        "feature", "category", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row")).write.parquet(fitted.slots_path)
    counts = spark.read.parquet(fitted.slots_path).groupBy("part", "feature").count().collect()
    fitted.slot_counts = {c: sum(r["count"] for r in counts if r["feature"] == c) for c in cats}
    by_part = [0] * (1 + max(r["part"] for r in counts))
    for r in counts:
        by_part[r["part"]] += r["count"]
    fitted.rows_before = list(accumulate(by_part, initial=0))[:-1]


# --- long-format views of the fitted preparation --------------------------------------

def standardized_long(df: DataFrame, fitted: FittedPreprocessor, key: str = "Customer_ID") -> DataFrame:
    """(key, feature, value) rows of the filled and scaled numeric features."""
    filled = fitted.filled(df.select(key, *fitted.kept_numeric))
    return filled.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                                  for c in fitted.kept_numeric])))


def one_hot_long(df: DataFrame, fitted: FittedPreprocessor, key: str = "Customer_ID") -> DataFrame:
    """(key, feature, category, slot, slots) rows: each customer's filled category and its slot."""
    slots = fitted.slots(df.sparkSession).select("feature", "category", "slot", "slots")
    return long_categories(df, fitted, key).join(slots, ["feature", "category"], "left").select(
        key, "feature", "category", "slot", "slots")


def design_long(df: DataFrame, fitted: FittedPreprocessor, key: str = "Customer_ID") -> DataFrame:
    """(key, position, name, value) rows of the design vector of every customer."""
    spark = df.sparkSession
    numeric = standardized_long(df, fitted, key)
    npos = spark.createDataFrame([(c, i) for i, c in enumerate(fitted.kept_numeric)],
                                 "feature string, position int")
    num_rows = numeric.join(F.broadcast(npos), "feature").select(
        key, "position", F.col("feature").alias("name"), "value")
    slots = fitted.slots(spark).select("feature", F.col("category").alias("slot_value"), "position", "name")
    cat_rows = long_categories(df, fitted, key).join(slots, "feature").select(
        key, "position", "name", (F.col("category") == F.col("slot_value")).cast("double").alias("value"))
    return num_rows.unionByName(cat_rows)

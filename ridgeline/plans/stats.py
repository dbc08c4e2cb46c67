"""Health-tracker statistics: class shares, descriptive statistics, frequency
tables, Welch tests, event probabilities, label dictionaries, baselines and
evaluation of simple predictions.

Each job reads the raw tables from a data folder, types them as the ingest
job does, and returns a small DataFrame of results. Every pass over the
daily rows is an aggregation with map-side combining; pairs, ranks and
thresholds are only ever formed over aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import describe, evaluation, features, inference, splits
from ridgeline.operators.ranking import exact_quantiles, join_null_safe
from ridgeline.plans.tracker import (LIFESTYLES, MEASURES, SEDENTARY, TYPED_COLUMNS,
                                     TYPED_METRICS_SQL, build_profiles, metric_means,
                                     read_raw_metrics, read_users, split_users, typed_metrics,
                                     user_split_sql)

# ------------------------------------------------------------------ labels

def lifestyle_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct self-reported lifestyles of users, NULL included when present."""
    return read_users(spark, data_dir).select("lifestyle").distinct()


LIFESTYLE_VALUES_SQL = "SELECT DISTINCT lifestyle FROM tracker_users"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifestyle labels coded 0 .. k-1 in code-point order, as a mapping table."""
    return features.label_codes(read_users(spark, data_dir), "lifestyle", "code")


LABEL_ENCODE_SQL = """
SELECT lifestyle, CAST(row_number() OVER (ORDER BY lifestyle) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT lifestyle FROM tracker_users WHERE lifestyle IS NOT NULL) d"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifestyles of the per-device means indexed by falling frequency, ties alphabetical."""
    return features.label_frequency_index(metric_means(spark, data_dir), "lifestyle",
                                          "label", "n").select("lifestyle", "n", "label")


LABEL_INDEX_SQL = "WITH " + TYPED_METRICS_SQL + """,
means AS (SELECT DISTINCT device_id, lifestyle FROM typed)
SELECT lifestyle, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, lifestyle) - 1 AS DOUBLE) AS label
FROM means WHERE lifestyle IS NOT NULL GROUP BY lifestyle"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's country as an indicator array over the sorted distinct countries."""
    users = read_users(spark, data_dir).select("device_id", "country")
    return features.one_hot(users, "country", "country_vec")


# ------------------------------------------------------------------ shares

def daily_lifestyle_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per lifestyle with the total row count and the share."""
    return describe.group_shares(read_raw_metrics(spark, data_dir), ["lifestyle"],
                                 "n_rows", "total_rows", "share")


DAILY_LIFESTYLE_SHARES_SQL = """
SELECT lifestyle, count(*) AS n_rows, sum(count(*)) OVER ()::BIGINT AS total_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM daily_metrics GROUP BY lifestyle"""


def train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users on the training side of the persisted split."""
    return split_users(spark, data_dir).where(F.col("split") == "train")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users per lifestyle class, with the total and the share."""
    return describe.group_shares(train_users(spark, data_dir), ["lifestyle"],
                                 "users", "total_users", "share")


CLASS_DISTRIBUTION_SQL = "WITH " + user_split_sql() + """
SELECT lifestyle, count(*) AS users, sum(count(*)) OVER ()::BIGINT AS total_users,
       count(*) / sum(count(*)) OVER () AS share
FROM split_users WHERE split = 'train' GROUP BY lifestyle"""


def sedentary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sedentary and all training users per country."""
    return (train_users(spark, data_dir).groupBy("country")
            .agg(F.count_if(F.col("lifestyle") == SEDENTARY).alias("sedentary_users"),
                 F.count(F.lit(1)).alias("total_users"))
            .withColumn("share", (F.col("sedentary_users") / F.col("total_users")).cast("double")))


SEDENTARY_BY_COUNTRY_SQL = "WITH " + user_split_sql() + """
SELECT country, count_if(lifestyle = 'Sedentary') AS sedentary_users, count(*) AS total_users,
       count_if(lifestyle = 'Sedentary') / count(*) AS share
FROM split_users WHERE split = 'train' GROUP BY country"""


def sedentary_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sedentary share in training and the test accuracy of always answering 'not sedentary'."""
    users = split_users(spark, data_dir)
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    not_sed = F.col("lifestyle").isNotNull() & (F.col("lifestyle") != SEDENTARY)
    agg = users.agg(
        F.count_if(train).alias("train_users"),
        F.count_if(train & (F.col("lifestyle") == SEDENTARY)).alias("train_sedentary"),
        F.count_if(test).alias("test_users"),
        F.count_if(test & not_sed).alias("test_not_sedentary"))
    return agg.select(
        "train_users", "train_sedentary",
        F.try_divide(F.col("train_sedentary"), F.col("train_users")).cast("double")
        .alias("sedentary_share"),
        "test_users", "test_not_sedentary",
        F.try_divide(F.col("test_not_sedentary"), F.col("test_users")).cast("double")
        .alias("baseline_accuracy"))


SEDENTARY_BASELINE_REPORT_SQL = "WITH " + user_split_sql() + """
SELECT count_if(split = 'train') AS train_users,
       count_if(split = 'train' AND lifestyle = 'Sedentary') AS train_sedentary,
       count_if(split = 'train' AND lifestyle = 'Sedentary') / count_if(split = 'train') AS sedentary_share,
       count_if(split = 'test') AS test_users,
       count_if(split = 'test' AND lifestyle IS NOT NULL AND lifestyle <> 'Sedentary') AS test_not_sedentary,
       count_if(split = 'test' AND lifestyle IS NOT NULL AND lifestyle <> 'Sedentary') / count_if(split = 'test') AS baseline_accuracy
FROM split_users"""


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the commonest training lifestyle for every test user and score it."""
    users = split_users(spark, data_dir)
    train = users.where(F.col("split") == "train")
    counts = (train.where(F.col("lifestyle").isNotNull()).groupBy("lifestyle")
              .agg(F.count(F.lit(1)).alias("_c")))
    # Top class among the class counts: a bounded top-1 over at most one row per class.
    top = counts.orderBy(F.col("_c").desc(), F.col("lifestyle")).limit(1).select(
        F.col("lifestyle").alias("predicted_class"), "_c")
    sizes = users.agg(F.count_if(F.col("split") == "train").alias("_train"))
    scored = (users.where(F.col("split") == "test")
              .join(F.broadcast(top), F.lit(True), "left")
              .agg(F.count(F.lit(1)).alias("test_users"),
                   F.count_if(F.col("lifestyle") == F.col("predicted_class")).alias("_hits")))
    return (top.crossJoin(sizes).crossJoin(scored)
            .select("predicted_class",
                    (F.col("_c") / F.col("_train")).cast("double").alias("train_share"),
                    F.try_divide(F.col("_hits"), F.col("test_users")).cast("double")
                    .alias("test_accuracy"),
                    "test_users"))


MAJORITY_BASELINE_SQL = "WITH " + user_split_sql() + """,
top AS (SELECT lifestyle, count(*) AS c FROM split_users
        WHERE split = 'train' AND lifestyle IS NOT NULL
        GROUP BY lifestyle ORDER BY c DESC, lifestyle LIMIT 1)
SELECT top.lifestyle AS predicted_class,
       top.c / (SELECT count(*) FROM split_users WHERE split = 'train') AS train_share,
       (SELECT count_if(lifestyle = top.lifestyle) / count(*) FROM split_users WHERE split = 'test') AS test_accuracy,
       (SELECT count(*) FROM split_users WHERE split = 'test') AS test_users
FROM top"""


# --------------------------------------------------------- probabilities

def sedentary_rate(users: DataFrame) -> DataFrame:
    """One row: the share of sedentary users among users with a known lifestyle."""
    return inference.bernoulli_rate(users, F.col("lifestyle") == SEDENTARY,
                                    F.col("lifestyle").isNotNull())


def event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(sedentary), P(Canada), both, either, and the product for comparison, over users."""
    return inference.event_probabilities(read_users(spark, data_dir),
                                         F.col("lifestyle") == SEDENTARY,
                                         F.col("country") == "Canada")


EVENT_PROBABILITIES_SQL = """
WITH c AS (SELECT count(*) AS n, count_if(lifestyle = 'Sedentary') AS a,
                  count_if(country = 'Canada') AS b,
                  count_if(lifestyle = 'Sedentary' AND country = 'Canada') AS ab
           FROM tracker_users)
SELECT a / n AS p_a, b / n AS p_b, ab / n AS p_a_and_b, a / n + b / n - ab / n AS p_a_or_b,
       (a / n) * (b / n) AS p_a_times_p_b FROM c"""


def bernoulli_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(X = 0) and P(X = 1) for X = 'user is sedentary', p from users with a known lifestyle."""
    return inference.bernoulli_pmf(sedentary_rate(read_users(spark, data_dir)))


BERNOULLI_PMF_SQL = """
WITH r AS (SELECT avg(CASE WHEN lifestyle = 'Sedentary' THEN 1.0 ELSE 0.0 END) AS p
           FROM tracker_users WHERE lifestyle IS NOT NULL)
SELECT x, power(p, x) * power(1 - p, 1 - x) AS probability
FROM r, (SELECT 0 AS x UNION ALL SELECT 1) xs"""


def bernoulli_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, variance and skew of the sedentary indicator over users with a known lifestyle."""
    return inference.bernoulli_moments(sedentary_rate(read_users(spark, data_dir)))


BERNOULLI_MOMENTS_SQL = """
WITH r AS (SELECT avg(CASE WHEN lifestyle = 'Sedentary' THEN 1.0 ELSE 0.0 END) AS p
           FROM tracker_users WHERE lifestyle IS NOT NULL)
SELECT p, p AS mean, p * (1 - p) AS variance,
       CASE WHEN p * (1 - p) > 0 THEN (1 - 2 * p) / sqrt(p * (1 - p)) END AS skew FROM r"""


# ----------------------------------------------------- descriptive statistics

def typed_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily rows unpivoted to (lifestyle, measure, value)."""
    return describe.measures_long(typed_metrics(spark, data_dir), ["lifestyle"], MEASURES)


def _measures_long_sql() -> str:
    parts = [f"SELECT lifestyle, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM typed"
             for m in MEASURES]
    return "long AS (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def lifestyle_descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, mode, spread and quartiles of each measure per lifestyle."""
    return describe.describe_long(typed_long(spark, data_dir), ["lifestyle", "measure"])


LIFESTYLE_DESCRIPTIVE_STATS_SQL = "WITH " + TYPED_METRICS_SQL + ",\n" + _measures_long_sql() + """,
stats AS (
  SELECT lifestyle, measure, count(value) AS n, avg(value) AS mean,
         quantile_cont(value, 0.5) AS median, var_samp(value) AS variance,
         stddev_samp(value) AS stddev, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY lifestyle, measure),
modes AS (
  SELECT lifestyle, measure, v FROM (
    SELECT lifestyle, measure, CAST(trunc(value) AS BIGINT) AS v,
           row_number() OVER (PARTITION BY lifestyle, measure
                              ORDER BY count(*) DESC, CAST(trunc(value) AS BIGINT)) AS rn
    FROM long WHERE value IS NOT NULL GROUP BY lifestyle, measure, CAST(trunc(value) AS BIGINT)) r
  WHERE rn = 1)
SELECT s.lifestyle, s.measure, s.n, s.mean, TRY_CAST(trunc(s.mean) AS INTEGER) AS mean_int,
       s.median, m.v AS mode, s.variance, s.stddev, s.q1, s.q3, s.q3 - s.q1 AS iqr
FROM stats s LEFT JOIN modes m
  ON s.lifestyle IS NOT DISTINCT FROM m.lifestyle AND s.measure = m.measure"""


def frequency_table(spark: SparkSession, data_dir: str,
                    measure: str = "resting_heartrate") -> DataFrame:
    """How often each whole-number value of one measure occurs per lifestyle."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    return describe.frequency_table(typed_metrics(spark, data_dir), ["lifestyle"], measure,
                                    "value", "n")


def frequency_table_sql(measure: str = "resting_heartrate") -> str:
    return "WITH " + TYPED_METRICS_SQL + f"""
SELECT lifestyle, CAST(trunc({measure}) AS BIGINT) AS value, count(*) AS n
FROM typed WHERE {measure} IS NOT NULL GROUP BY lifestyle, CAST(trunc({measure}) AS BIGINT)"""


FREQUENCY_TABLE_SQL = frequency_table_sql()


def approx_percentiles_by_lifestyle(spark: SparkSession, data_dir: str,
                                    accuracy: int = 1000) -> DataFrame:
    """Sketch-based quartiles of each measure per lifestyle (rank error at most n / accuracy).

    The default keeps the rank error at 0.1% of n, ten times inside a 1%
    tolerance, with sketches a tenth the size of Spark's default.
    """
    return describe.approx_quartiles_long(typed_long(spark, data_dir), ["lifestyle", "measure"],
                                          "value", accuracy)


# ------------------------------------------------------------ Welch tests

def steps_welch_t_test(spark: SparkSession, data_dir: str, side_1: str = "Athlete",
                       side_2: str = "Cardio Enthusiast", alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of mean daily steps between two lifestyles, from one aggregation."""
    typed = typed_metrics(spark, data_dir)
    steps = F.col("steps").cast("double")
    one = F.when(F.col("lifestyle") == side_1, steps)
    two = F.when(F.col("lifestyle") == side_2, steps)
    summary = typed.agg(F.count(one).alias("n_1"), F.avg(one).alias("mean_1"),
                        F.var_samp(one).alias("var_1"), F.count(two).alias("n_2"),
                        F.avg(two).alias("mean_2"), F.var_samp(two).alias("var_2"))
    return inference.welch_from_summary(summary, alpha).select(
        "n_1", "mean_1", "var_1", "n_2", "mean_2", "var_2", "t", "df", "p_value", "reject")


def welch_tests_all_pairs(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test for every pair of lifestyles on every measure."""
    rows = typed_metrics(spark, data_dir).where(F.col("lifestyle").isNotNull())
    sums = inference.side_summaries(rows, MEASURES, "lifestyle")
    return inference.welch_pairs(sums, ["measure"], "lifestyle", alpha).select(
        "measure", "lifestyle_1", "lifestyle_2", "n_1", "mean_1", "var_1", "n_2", "mean_2",
        "var_2", "t", "df", "p_value", "reject")


def _t_tail_sql(source: str, keys: str) -> str:
    """DuckDB two-sided Student-t tail by midpoint integration of the density (an
    independent method from the continued fraction used in Spark).

    The tail beyond |t| is mapped onto (0, 1] by s = |t| + c (1 - w) / w with
    c = 1 / (1 + |t|), so the decay of the density spans the whole interval.
    """
    return f"""
tail AS (
  SELECT {keys}, 2.0 * sum(exp(lgamma((df + 1) / 2) - lgamma(df / 2) - 0.5 * ln(df * pi())
                   - (df + 1) / 2 * ln(1 + power(abs(t) + (1 - w) / w / (1 + abs(t)), 2) / df))
                   / (w * w) / (1 + abs(t))) / 100000 AS p
  FROM {source}, (SELECT (i - 0.5) / 100000 AS w FROM range(1, 100001) g(i)) grid
  WHERE t IS NOT NULL GROUP BY {keys})"""


def _welch_sql(summary: str, keys: str, key_select: str) -> str:
    return f"""{summary},
tests AS (
  SELECT *, CASE WHEN ok THEN (mean_1 - mean_2) / sqrt(var_1 / n_1 + var_2 / n_2) END AS t,
         CASE WHEN ok THEN power(var_1 / n_1 + var_2 / n_2, 2)
              / (power(var_1 / n_1, 2) / (n_1 - 1) + power(var_2 / n_2, 2) / (n_2 - 1)) END AS df
  FROM (SELECT *, n_1 >= 2 AND n_2 >= 2 AND NOT (var_1 = 0 AND var_2 = 0) AS ok FROM summary) s),
{_t_tail_sql('tests', keys)}
SELECT {key_select}n_1, mean_1, var_1, n_2, mean_2, var_2, t, df,
       CASE WHEN ok THEN least(1.0, tail.p) END AS p_value,
       CASE WHEN ok THEN least(1.0, tail.p) < 0.05 END AS reject
FROM tests LEFT JOIN tail USING ({keys})"""


STEPS_WELCH_T_TEST_SQL = "WITH " + TYPED_METRICS_SQL + ",\n" + _welch_sql("""
summary AS (
  SELECT 1 AS one,
         count(CASE WHEN lifestyle = 'Athlete' THEN steps END) AS n_1,
         avg(CASE WHEN lifestyle = 'Athlete' THEN steps END) AS mean_1,
         var_samp(CASE WHEN lifestyle = 'Athlete' THEN steps END) AS var_1,
         count(CASE WHEN lifestyle = 'Cardio Enthusiast' THEN steps END) AS n_2,
         avg(CASE WHEN lifestyle = 'Cardio Enthusiast' THEN steps END) AS mean_2,
         var_samp(CASE WHEN lifestyle = 'Cardio Enthusiast' THEN steps END) AS var_2
  FROM typed)""", "one", "")

WELCH_TESTS_ALL_PAIRS_SQL = "WITH " + TYPED_METRICS_SQL + ",\n" + _measures_long_sql() + """,
sides AS (SELECT measure, lifestyle, count(value) AS n, avg(value) AS mean, var_samp(value) AS var
          FROM long WHERE lifestyle IS NOT NULL GROUP BY measure, lifestyle)""" \
    + ",\n" + _welch_sql("""
summary AS (
  SELECT a.measure, a.lifestyle AS lifestyle_1, b.lifestyle AS lifestyle_2,
         a.n AS n_1, a.mean AS mean_1, a.var AS var_1, b.n AS n_2, b.mean AS mean_2, b.var AS var_2
  FROM sides a JOIN sides b ON a.measure = b.measure AND a.lifestyle < b.lifestyle)""",
    "measure, lifestyle_1, lifestyle_2", "measure, lifestyle_1, lifestyle_2, ")


# --------------------------------------------------------------- dedup

def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily rows with exact repeats removed; corrected uploads stay.

    Repeats are few, so rows are dealt out before they are compared: no task keeps all
    rows of a large file in memory. The steps divide the days of the shared default device.
    """
    dealt = typed_metrics(spark, data_dir).repartition("device_id", "dte", "steps")
    return dealt.dropDuplicates().select(*TYPED_COLUMNS)


DISTINCT_ROWS_SQL = "WITH " + TYPED_METRICS_SQL + """
SELECT DISTINCT device_id, dte, resting_heartrate, active_heartrate, bmi, vo2, workout_minutes,
       lifestyle, steps FROM typed"""


# ------------------------------------------------------- confusion matrices

def confusion_matrix(spark: SparkSession, data_dir: str,
                     labels: Sequence[str] = tuple(LIFESTYLES)) -> DataFrame:
    """Daily rows per (user's lifestyle, row's lifestyle) over labels x labels, zeros included.

    Daily rows are first counted per (device, row lifestyle), so the join to
    users sees one row per device and lifestyle, not one per day.
    """
    per_device = (read_raw_metrics(spark, data_dir)
                  .groupBy("device_id", F.col("lifestyle").alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("_w")))
    users = read_users(spark, data_dir).select("device_id", F.col("lifestyle").alias("actual"))
    pairs = per_device.join(users, "device_id")
    return evaluation.confusion_counts(pairs, labels, weight_col="_w")


def confusion_matrix_sql(labels: Sequence[str] = tuple(LIFESTYLES)) -> str:
    values = ", ".join(f"('{lab}')" for lab in labels)
    return f"""
WITH labels(l) AS (VALUES {values}),
grid AS (SELECT a.l AS actual, p.l AS predicted FROM labels a CROSS JOIN labels p),
c AS (SELECT u.lifestyle AS actual, m.lifestyle AS predicted, count(*) AS n
      FROM daily_metrics m JOIN tracker_users u ON m.device_id = u.device_id GROUP BY 1, 2)
SELECT g.actual, g.predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN c ON g.actual = c.actual AND g.predicted = c.predicted"""


CONFUSION_MATRIX_SQL = confusion_matrix_sql()


def label_column_name(label: str) -> str:
    """Column name for a class label: lower case, spaces as underscores."""
    return "_".join(label.lower().split())


def confusion_matrix_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifestyle confusion counts as a grid: rows actual, columns predicted."""
    labels = list(LIFESTYLES)
    counts = confusion_matrix(spark, data_dir, labels)
    return evaluation.confusion_grid(counts, labels, [label_column_name(x) for x in labels])


CONFUSION_MATRIX_LABELED_SQL = "WITH cm AS (" + CONFUSION_MATRIX_SQL + """)
SELECT actual,
       sum(CASE WHEN predicted = 'Athlete' THEN n ELSE 0 END)::BIGINT AS athlete,
       sum(CASE WHEN predicted = 'Cardio Enthusiast' THEN n ELSE 0 END)::BIGINT AS cardio_enthusiast,
       sum(CASE WHEN predicted = 'Sedentary' THEN n ELSE 0 END)::BIGINT AS sedentary,
       sum(CASE WHEN predicted = 'Weight Trainer' THEN n ELSE 0 END)::BIGINT AS weight_trainer
FROM cm GROUP BY actual"""


# ----------------------------------------------------------- evaluation

PROFILES_SQL = TYPED_METRICS_SQL + """,
profiles AS (
  SELECT t.device_id, avg(t.bmi) AS mean_bmi, avg(t.active_heartrate) AS mean_active_heartrate,
         avg(t.resting_heartrate) AS mean_resting_heartrate, avg(t.vo2) AS mean_vo2,
         avg(t.steps) AS mean_steps, u.lifestyle
  FROM typed t JOIN tracker_users u ON t.device_id = u.device_id
  GROUP BY t.device_id, u.lifestyle)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well low mean steps ranks sedentary users first: exact AUC with half credit for ties."""
    prof = build_profiles(spark, data_dir).where(
        F.col("lifestyle").isNotNull() & F.col("mean_steps").isNotNull())
    scored = prof.select((F.col("lifestyle") == SEDENTARY).alias("positive"),
                         (-F.col("mean_steps")).alias("score"))
    return evaluation.binary_auc(scored, "positive", "score")


ROC_AUC_SQL = "WITH " + PROFILES_SQL + """,
s AS (SELECT lifestyle = 'Sedentary' AS pos, -mean_steps AS score FROM profiles
      WHERE lifestyle IS NOT NULL AND mean_steps IS NOT NULL),
r AS (SELECT pos, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS ar
      FROM s)
SELECT count_if(pos) AS positives, count_if(NOT pos) AS negatives,
       CASE WHEN count_if(pos) > 0 AND count_if(NOT pos) > 0 THEN
         (sum(CASE WHEN pos THEN ar END) - count_if(pos) * (count_if(pos) + 1) / 2.0)
         / (count_if(pos) * count_if(NOT pos)) END AS auc
FROM r"""


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of predicting a device's mean steps by its lifestyle's mean (NULL its own group)."""
    prof = build_profiles(spark, data_dir).where(F.col("mean_steps").isNotNull())
    group_means = prof.groupBy("lifestyle").agg(F.avg("mean_steps").alias("prediction"))
    pred = join_null_safe(prof, group_means, ["lifestyle"])
    return evaluation.regression_errors(pred, "mean_steps", "prediction").select(
        "n", "mse", "rmse", "mae", "r2")


REGRESSION_ERRORS_SQL = "WITH " + PROFILES_SQL + """,
p AS (SELECT mean_steps AS y, avg(mean_steps) OVER (PARTITION BY lifestyle) AS yhat,
             avg(mean_steps) OVER () AS ybar
      FROM profiles WHERE mean_steps IS NOT NULL)
SELECT count(*) AS n, avg(power(y - yhat, 2)) AS mse, sqrt(avg(power(y - yhat, 2))) AS rmse,
       avg(abs(y - yhat)) AS mae,
       CASE WHEN sum(power(y - ybar, 2)) > 0
            THEN 1 - sum(power(y - yhat, 2)) / sum(power(y - ybar, 2)) END AS r2
FROM p"""


# ------------------------------------------------------ samples and splits

def sample_rows(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 7) -> DataFrame:
    """A repeatable sample of n device profiles, without replacement."""
    return splits.sample_rows(build_profiles(spark, data_dir), ["device_id"], n, seed)


def split_by_device(spark: SparkSession, data_dir: str, seed: int = 42,
                    test_fraction: float = 0.2) -> DataFrame:
    """Typed daily rows labelled train/test by device: exactly ceil(0.2 d) test devices."""
    typed = typed_metrics(spark, data_dir)
    return splits.exact_split(typed, ["device_id"], test_fraction, seed).select(
        *TYPED_COLUMNS, "split")


SPLIT_BY_DEVICE_SQL = "WITH " + TYPED_METRICS_SQL + """,
devices AS (
  SELECT device_id,
         CASE WHEN row_number() OVER (ORDER BY h, device_id) <= ceil(0.2 * count(*) OVER ())
              THEN 'test' ELSE 'train' END AS split
  FROM (SELECT DISTINCT device_id, ('0x' || substr(md5('42:' || device_id), 1, 15))::BIGINT AS h
        FROM typed) d)
SELECT t.device_id, t.dte, t.resting_heartrate, t.active_heartrate, t.bmi, t.vo2,
       t.workout_minutes, t.lifestyle, t.steps, d.split
FROM typed t JOIN devices d ON t.device_id = d.device_id"""


ONE_HOT_ENCODE_SQL = """
SELECT device_id, country,
       list_transform(cats, lambda c: CASE WHEN c = country THEN 1 ELSE 0 END) AS country_vec
FROM tracker_users,
     (SELECT list_sort(list(DISTINCT country)) AS cats FROM tracker_users WHERE country IS NOT NULL) c"""


def iqr_by_group(spark: SparkSession, data_dir: str, measure: str = "steps") -> DataFrame:
    """Exact first and third quartiles of one daily measure per lifestyle, and their difference."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    typed = typed_metrics(spark, data_dir).select(
        "lifestyle", F.col(measure).cast("double").alias("value"))
    q = exact_quantiles(typed, ["lifestyle"], "value", {"q1": 0.25, "q3": 0.75})
    return q.select("lifestyle", "n", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def iqr_by_group_sql(measure: str = "steps") -> str:
    return "WITH " + TYPED_METRICS_SQL + f"""
SELECT lifestyle, count({measure}) AS n, quantile_cont({measure}, 0.25) AS q1,
       quantile_cont({measure}, 0.75) AS q3,
       quantile_cont({measure}, 0.75) - quantile_cont({measure}, 0.25) AS iqr
FROM typed WHERE {measure} IS NOT NULL GROUP BY lifestyle"""


IQR_BY_GROUP_SQL = iqr_by_group_sql()

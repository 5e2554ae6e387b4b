"""How likely each open delivery is to miss its due time, learned from past ones.

Every snapshot that lists a delivery open before its due time is an example of
what was known then; what became of the delivery is its label. Deliveries first
listed when already late teach nothing about the others and are left out. A logistic
regression learns from all of them, each delivery counting once. The site's own
past late share is one of its inputs, without the delivery in question, and
pulled towards the share of all sites where a site has few deliveries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.functions import local_time
from orderpulse.operators import deliveries as D
from orderpulse.operators import snapshots as S
from orderpulse.operators.billing import with_site_zone
from orderpulse.plans.delivery_reports import open_due_rows
from orderpulse.plans.storage import new_run_dir, spread, write_table
from orderpulse.sources.tables import LandingArea

KINDS = ("status", "tipo_item", "tipo_limite")
NUMBERS = ("log_hours_left", "log_hours_open", "site_share")
# So many deliveries of average lateness are added to each site's past.
SHARE_WEIGHT = 20
# Deliveries due after this share of all decided ones are kept for the test.
TEST_FROM = 0.75
REGULARISATION = 1e-3


def examples(seen: DataFrame, sites: DataFrame) -> DataFrame:
    """`sightings` not after their due time, with the numbers known at that moment."""
    opened = F.min("snapshot_ts").over(Window.partitionBy("site_id", "delivery"))
    seen = spread(seen, seen.count(), "site_id", "delivery")
    rows = with_site_zone(seen.withColumn("opened", opened), sites).withColumn("now", local_time("snapshot_ts", "zone"))
    hours_left = F.timestamp_diff("MINUTE", F.col("now"), F.col("due")) / 60
    hours_open = (F.unix_seconds("snapshot_ts") - F.unix_seconds("opened")) / 3600
    return rows.where(F.col("due") >= F.col("now")).select(
        "site_id", "delivery", "snapshot_ts", "now", "due", F.log1p(hours_left).alias("log_hours_left"),
        F.log1p(hours_open).alias("log_hours_open"), *[F.concat(F.lit("="), F.coalesce(k, F.lit(""))).alias(k) for k in KINDS])


def with_share(rows: DataFrame, shares: DataFrame, overall: float, without: Column | None = None) -> DataFrame:
    """Add ``site_share``, leaving out one delivery with the label ``without`` where it is given."""
    late, decided = F.coalesce("n_late", F.lit(0)), F.coalesce("n_decided", F.lit(0))
    if without is not None:
        late, decided = late - without, decided - 1
    share = (late + SHARE_WEIGHT * F.lit(overall)) / (decided + SHARE_WEIGHT)
    joined = rows.join(shares.select("site_id", "n_late", "n_decided"), "site_id", "left")
    return joined.withColumn("site_share", share).drop("n_late", "n_decided")


class RiskModel:
    """Late risks learned from ``known`` examples, which have ``late`` (0 or 1) and a ``weight``."""

    def __init__(self, known: DataFrame):
        decided = known.select("site_id", "delivery", "late").distinct()
        self._shares = decided.groupBy("site_id").agg(F.sum("late").alias("n_late"), F.count("*").alias("n_decided"))
        row = decided.agg(F.count("*").alias("n"), F.coalesce(F.sum("late"), F.lit(0)).alias("late")).first()
        self.overall = (row["late"] + 1) / (row["n"] + 2)
        self._model = None
        # Without examples of both kinds only the shares tell anything.
        if known.select("late").distinct().count() == 2:
            coded = [f"{k}_code" for k in KINDS]
            flags = [f"{k}_flags" for k in KINDS]
            self._model = Pipeline(stages=[
                StringIndexer(inputCols=list(KINDS), outputCols=coded, handleInvalid="keep"),
                OneHotEncoder(inputCols=coded, outputCols=flags, handleInvalid="keep"),
                VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
                LogisticRegression(labelCol="late", weightCol="weight", regParam=REGULARISATION),
            ]).fit(with_share(known, self._shares, self.overall, F.col("late")))

    def estimate(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``site_share`` and ``late_risk``."""
        shared = with_share(rows, self._shares, self.overall)
        if self._model is None:
            return shared.withColumn("late_risk", F.col("site_share"))
        scored = self._model.transform(shared).withColumn("late_risk", vector_to_array("probability")[1])
        return scored.select(*shared.columns, "late_risk")


def late_delivery_risk(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The late risk of every open delivery of each site's current backlog that is not yet due.

    Writes ``out``/sightings, ``out``/risks, which is returned, and
    ``out``/test_error: the mean squared error over deliveries due later than
    those learned from, beside that of each site's past late share.
    """
    area = LandingArea(spark, base)
    out = out or new_run_dir(spark, "delivery_risk")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    complete, open_rows = open_due_rows(area)
    seen = written(D.sightings(open_rows, KINDS), "sightings")
    outcomes = D.delivery_outcomes(seen, complete, area.sites()).where(F.col("outcome") != D.UNDECIDED)
    outcomes = written(outcomes.select(
        "site_id", "delivery", F.col("due").alias("last_due"), (F.col("outcome") == D.LATE).cast("int").alias("late")), "outcomes")
    rows = written(examples(seen, area.sites()), "examples")
    # A due time may change; nothing seen after the one that decided the outcome is used.
    known = spread(rows, rows.count(), "site_id", "delivery").join(outcomes, ["site_id", "delivery"]).where(F.col("now") <= F.col("last_due"))
    weight = 1 / F.count("*").over(Window.partitionBy("site_id", "delivery"))
    known = written(known.withColumn("weight", weight), "known")

    day = F.unix_date(F.to_date("last_due"))
    cut = known.agg(F.percentile_approx(day, TEST_FROM)).first()[0] or 0
    tested = RiskModel(known.where(day <= cut)).estimate(known.where(day > cut))

    def error(estimate: str) -> Column:
        return F.sum(F.col("weight") * F.pow(F.col(estimate) - F.col("late"), 2)) / F.sum("weight")

    written(tested.agg(F.round(F.sum("weight")).cast("bigint").alias("n_deliveries"), error("late_risk").alias("model_error"),
                       error("site_share").alias("site_share_error")), "test_error")

    current = S.current_snapshots(complete)
    asked = rows.join(current, list(S.SNAPSHOT_KEY), "left_semi")
    risks = RiskModel(known).estimate(asked).select(
        "site_id", "delivery", "snapshot_ts", F.date_format("due", D.DUE_FORMAT).alias("due"), "late_risk")
    return written(risks, "risks")

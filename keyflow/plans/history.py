"""Jobs that follow keys through time: ledgers, latest values, flags in force and trends.

Keys compare exactly as stored and null is one key. Times are taken as stored, without a
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import total64
from keyflow.operators.running import running_by_key
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import keyed_flags, keyed_values


def running_balance_job(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Every usable feed row once, with its place among its key's rows and the key's running balance.

    The ledger is stored in ``out``. Rows without a key or a value are stored in
    ``quarantine``, once each.
    """
    rows = write_table(keyed_values(spark, root).distinct(), new_output_dir(spark, "distinct-rows"))
    usable = F.col("key").isNotNull() & F.col("value").isNotNull()
    write_table(rows.where(~usable), quarantine or new_output_dir(spark, "quarantine"))
    ledger = running_by_key(rows.where(usable), "key", ["event_time", "row_id", "value", "segment", "source", "loaded_at"],
                            sums={"entry_no": F.lit(1), "balance": F.col("value")})
    return write_table(ledger.select("row_id", "key", "event_time", "value", "entry_no", "balance"),
                       out or new_output_dir(spark, "ledger"))


RUNNING_BALANCE_JOB_SQL = """
SELECT row_id, key, event_time, value, row_number() OVER w AS entry_no, CAST(sum(value) OVER w AS BIGINT) AS balance
FROM (SELECT DISTINCT * FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL)
WINDOW w AS (PARTITION BY key ORDER BY event_time NULLS FIRST, row_id NULLS FIRST, value, segment NULLS FIRST,
             source NULLS FIRST, loaded_at NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""


def values_with_flag_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with the flag last set for its key when the value happened.

    Flags and values are put in one order of time, in which each value takes the latest
    flag before it. A flag set at the very time of a value comes first.
    """
    flags = keyed_flags(spark, root).where("set_at is not null").select(
        "key", F.col("set_at").alias("at"), F.lit(0).alias("turn"), F.col("flag_id").alias("id"),
        F.struct("flag_id", "flag").alias("set"), F.lit(None).cast("int").alias("value"))
    values = keyed_values(spark, root).select(
        "key", F.col("event_time").alias("at"), F.lit(1).alias("turn"), F.col("row_id").alias("id"),
        F.lit(None).cast("struct<flag_id: bigint, flag: boolean>").alias("set"), "value")
    found = running_by_key(flags.union(values), "key", ["at", "turn", "id"], latest={"in_force": F.col("set")})
    return found.where("turn = 1").select(
        F.col("id").alias("row_id"), "key", "value", F.col("at").alias("event_time"), "in_force.flag_id", "in_force.flag")


VALUES_WITH_FLAG_IN_FORCE_SQL = """
WITH f AS (SELECT key, set_at, max(flag_id) AS flag_id, arg_max(struct_pack(flag := flag), flag_id).flag AS flag
           FROM keyed_flags WHERE set_at IS NOT NULL GROUP BY key, set_at),
     t AS (SELECT *, lead(set_at) OVER (PARTITION BY key ORDER BY set_at) AS until FROM f)
SELECT v.row_id, v.key, v.value, v.event_time, t.flag_id, t.flag
FROM keyed_values v LEFT JOIN t ON v.key IS NOT DISTINCT FROM t.key AND v.event_time >= t.set_at
     AND (t.until IS NULL OR v.event_time < t.until)
"""


def value_quantiles_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the exact median, 90th and 99th percentile of its values, each one of them.

    Equal values are counted first, so a key is as large as its distinct values.
    """
    counts = keyed_values(spark, root).groupBy("key", "value").agg(F.count("value").alias("n"))
    placed = running_by_key(counts, "key", ["value"], sums={"up_to": F.col("n")})
    sizes = placed.groupBy(F.col("key").alias("of")).agg(F.sum("n").alias("n_values"))

    def percentile(q: int) -> Column:
        reached = F.col("value").isNotNull() & (F.col("up_to") * 100 >= F.col("n_values") * q)
        return F.min(F.when(reached, F.col("value"))).alias(f"p{q}")

    return placed.join(sizes, F.col("key").eqNullSafe(F.col("of"))).groupBy("key").agg(
        F.max("n_values").alias("n_values"), *map(percentile, (50, 90, 99)))


VALUE_QUANTILES_BY_KEY_SQL = """
WITH r AS (SELECT key, value, count(value) OVER (PARTITION BY key) AS n,
                  row_number() OVER (PARTITION BY key ORDER BY value NULLS LAST) AS place FROM keyed_values)
SELECT key, max(n) AS n_values, max(value) FILTER (WHERE place = (n * 50 + 99) // 100) AS p50,
       max(value) FILTER (WHERE place = (n * 90 + 99) // 100) AS p90,
       max(value) FILTER (WHERE place = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY key
"""


def merge_latest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """``stored`` (key, row_id, value, event_time) with ``arrived`` feed rows merged in, and what changed.

    A key keeps the row of the latest ``event_time``, then of the greatest ``row_id``.
    ``change`` is 'new', 'updated' or 'kept'. Merging the same rows again changes no row.
    """
    row = F.struct("event_time", "row_id", "value")
    both = stored.select("key", row.alias("row"), row.alias("old")).union(
        arrived.select("key", row.alias("row"), F.lit(None).cast("struct<event_time: timestamp_ntz, row_id: bigint, value: int>")))
    merged = both.groupBy("key").agg(F.max("row").alias("row"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("row") == F.col("old"), "kept").otherwise("updated")
    return merged.select("key", "row.row_id", "row.value", "row.event_time", change.alias("change"))


def merge_latest_values_job(spark: SparkSession, root: str, cut: str = "2026-03-01 00:00:00",
                            out: str | None = None) -> DataFrame:
    """Each key's latest value: a table stored from the rows loaded before ``cut``, the others merged into it."""
    rows = keyed_values(spark, root)
    early = F.coalesce(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    first = merge_latest(rows.where(F.lit(False)), rows.where(early)).drop("change")
    stored = write_table(first, new_output_dir(spark, "latest-values"))
    return write_table(merge_latest(stored, rows.where(~early)), out or new_output_dir(spark, "latest-values"))


MERGE_LATEST_VALUES_JOB_SQL = """
WITH r AS (SELECT *, coalesce(loaded_at < TIMESTAMP '2026-03-01', false) AS early FROM keyed_values),
     n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY event_time DESC NULLS LAST, row_id DESC NULLS LAST,
                                        value DESC NULLS LAST, early DESC) AS place,
                  bool_or(early) OVER (PARTITION BY key) AS known FROM r)
SELECT key, row_id, value, event_time,
       CASE WHEN NOT known THEN 'new' WHEN early THEN 'kept' ELSE 'updated' END AS change
FROM n WHERE place = 1
"""


def month_over_month_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each key's rows and total per month beside those of the month before, 0 where there are none.

    Every monthly total counts once for its month and once as the past of the next one,
    so keys that vanish get a row too, and no self-join is needed.
    """
    month = F.trunc(F.col("event_time").cast("date"), "month").alias("month")
    months = keyed_values(spark, root).groupBy("key", month).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("value").cast("long")), F.lit(0)).alias("sum"))
    zero = F.lit(0).cast("long")
    now = months.select("key", "month", F.col("n").alias("n_rows"), F.col("sum").alias("total"),
                        zero.alias("prev_n_rows"), zero.alias("prev_total"))
    past = months.where("month is not null").select("key", F.add_months("month", 1), zero, zero, "n", "sum")
    last = keyed_values(spark, root).agg(F.trunc(F.max("event_time").cast("date"), "month")).scalar()
    both = now.union(past.toDF(*now.columns).where(F.col("month") <= last))
    return both.groupBy("key", "month").agg(*[F.sum(name).alias(name) for name in now.columns[2:]]).withColumn(
        "change", F.col("total") - F.col("prev_total"))


MONTH_OVER_MONTH_BY_KEY_SQL = """
WITH m AS (SELECT key, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS n,
                  CAST(coalesce(sum(value), 0) AS BIGINT) AS t FROM keyed_values GROUP BY 1, 2),
     k AS (SELECT key, month FROM m UNION
           SELECT key, CAST(month + INTERVAL 1 MONTH AS DATE) FROM m WHERE month < (SELECT max(month) FROM m))
SELECT k.key, k.month, coalesce(a.n, 0) AS n_rows, coalesce(a.t, 0) AS total, coalesce(b.n, 0) AS prev_n_rows,
       coalesce(b.t, 0) AS prev_total, coalesce(a.t, 0) - coalesce(b.t, 0) AS change
FROM k LEFT JOIN m a ON k.key IS NOT DISTINCT FROM a.key AND k.month IS NOT DISTINCT FROM a.month
       LEFT JOIN m b ON k.key IS NOT DISTINCT FROM b.key AND k.month = b.month + INTERVAL 1 MONTH
"""


def key_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Of the keys first seen in a week, how many are active again in each later week.

    Weeks start on Monday. Rows without ``event_time`` belong to no week.
    """
    week = F.trunc(F.col("event_time").cast("date"), "week").alias("week")
    active = keyed_values(spark, root).where("event_time is not null").select("key", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("key")).alias("cohort")
    counts = active.select("key", "week", cohort).groupBy(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_keys"))
    # All keys of a cohort are active in its own week.
    keys = F.max(F.when(F.col("weeks_later") == 0, F.col("n_keys"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_keys", keys).withColumn("share", F.col("n_keys") / F.col("cohort_keys"))


KEY_RETENTION_BY_WEEK_SQL = """
WITH w AS (SELECT DISTINCT key, CAST(date_trunc('week', event_time) AS DATE) AS week
           FROM keyed_values WHERE event_time IS NOT NULL),
     c AS (SELECT week, min(week) OVER (PARTITION BY key) AS cohort FROM w),
     s AS (SELECT cohort, count(*) AS cohort_keys FROM c WHERE week = cohort GROUP BY cohort)
SELECT cohort, CAST((week - cohort) // 7 AS INTEGER) AS weeks_later, count(*) AS n_keys, cohort_keys,
       count(*) / cohort_keys AS share
FROM c JOIN s USING (cohort) GROUP BY cohort, week, cohort_keys
"""


def key_sessions_job(spark: SparkSession, root: str, pause: str = "30 minutes", out: str | None = None) -> DataFrame:
    """Each key's activity in sessions, which end where the key rests for more than ``pause``; stored as a table.

    Rows are told apart by the gap to the row before, so a hot key's rows are spread over
    tasks and never gathered.
    """
    rows = keyed_values(spark, root).distinct()
    timed = running_by_key(rows, "key", ["event_time", "row_id"], earlier={"before": F.col("event_time")})
    rested = F.col("before").isNull() | (F.col("event_time") > F.col("before") + F.expr(f"interval {pause}"))
    marked = timed.select("key", "event_time", "row_id", "value", rested.cast("int").alias("starts"))
    # Of rows at one time, the one that starts the session has the smallest id.
    numbered = running_by_key(marked, "key", ["event_time", "row_id"], sums={"session_no": F.col("starts")})
    sessions = numbered.groupBy("key", "session_no").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("n_rows"),
        total64("value").alias("total"))
    return write_table(sessions, out or new_output_dir(spark, "sessions"))


KEY_SESSIONS_JOB_SQL = """
WITH r AS (SELECT DISTINCT * FROM keyed_values),
     g AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM r
           WINDOW w AS (PARTITION BY key ORDER BY event_time, row_id)),
     s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY key ORDER BY event_time, row_id ROWS UNBOUNDED PRECEDING) AS no FROM g)
SELECT key, CAST(no AS BIGINT) AS session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM s GROUP BY key, no
"""


def flag_periods_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each key, the periods in which its flag stayed the same, stored as a table.

    Of settings at one time the one with the greatest ``flag_id`` counts. Each change of
    the flag ends the period before it; a key's last period is open.
    """
    settings = keyed_flags(spark, root).where("set_at is not null").groupBy("key", "set_at").agg(
        F.max_by(F.struct("flag"), "flag_id").alias("state"))
    known = running_by_key(settings, "key", ["set_at"], earlier={"before": F.col("state")})
    begun = write_table(known.where("before is null or not before.flag <=> state.flag").select(
        "key", F.struct(F.col("set_at").alias("valid_from"), "state.flag").alias("period"), F.col("set_at").alias("at")),
        new_output_dir(spark, "flag-changes"))
    closed = running_by_key(begun, "key", ["at"], earlier={"last": F.col("period")}).where("last is not null").select(
        "key", "last.flag", "last.valid_from", F.col("at").alias("valid_to"))
    still_open = begun.groupBy("key").agg(F.max_by("period", "at").alias("period")).select(
        "key", "period.flag", "period.valid_from", F.lit(None).cast("timestamp_ntz"))
    return write_table(closed.union(still_open), out or new_output_dir(spark, "flag-periods"))


FLAG_PERIODS_JOB_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY key, set_at ORDER BY flag_id DESC) AS place
           FROM keyed_flags WHERE set_at IS NOT NULL),
     c AS (SELECT key, flag, set_at, row_number() OVER w = 1 OR flag IS DISTINCT FROM lag(flag) OVER w AS changes
           FROM s WHERE place = 1 WINDOW w AS (PARTITION BY key ORDER BY set_at))
SELECT key, flag, set_at AS valid_from, lead(set_at) OVER (PARTITION BY key ORDER BY set_at) AS valid_to
FROM c WHERE changes
"""


def day_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each event day had arrived after each number of days of waiting for late rows.

    Running sums are taken over one row per day and wait, not over the feed.
    """
    day = F.col("event_time").cast("date").alias("day")
    waited = F.datediff(F.col("loaded_at").cast("date"), F.col("event_time").cast("date")).alias("days_waited")
    waits = keyed_values(spark, root).distinct().groupBy(day, waited).agg(
        F.count(F.lit(1)).alias("n_new"), F.coalesce(total64("value"), F.lit(0)).alias("sum"))
    whole = Window.partitionBy("day")
    so_far = whole.orderBy("days_waited").rowsBetween(Window.unboundedPreceding, 0)
    return waits.select("day", "days_waited", "n_new", F.sum("n_new").over(so_far).alias("n_rows"),
                        F.sum("sum").over(so_far).alias("total"),
                        (F.sum("n_new").over(so_far) / F.sum("n_new").over(whole)).alias("share"))


DAY_COMPLETENESS_REPORT_SQL = """
WITH w AS (SELECT CAST(event_time AS DATE) AS day, CAST(loaded_at AS DATE) - CAST(event_time AS DATE) AS days_waited,
                  count(*) AS n_new, coalesce(sum(value), 0) AS t FROM (SELECT DISTINCT * FROM keyed_values) GROUP BY 1, 2)
SELECT day, CAST(days_waited AS INT) AS days_waited, n_new, CAST(sum(n_new) OVER r AS BIGINT) AS n_rows, CAST(sum(t) OVER r AS BIGINT) AS total,
       sum(n_new) OVER r / sum(n_new) OVER (PARTITION BY day) AS share
FROM w WINDOW r AS (PARTITION BY day ORDER BY days_waited)
"""


def unusual_values_report(spark: SparkSession, root: str, spread: float = 1.5) -> DataFrame:
    """Feed rows whose value lies more than ``spread`` interquartile ranges outside its key's quartiles.

    Quartiles are exact and come from counts of equal values.
    """
    rows = write_table(keyed_values(spark, root).where("value is not null").distinct(), new_output_dir(spark, "distinct-rows"))
    counts = rows.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = write_table(running_by_key(counts, "key", ["value"], sums={"up_to": F.col("n")}), new_output_dir(spark, "value-places"))
    sizes = placed.groupBy(F.col("key").alias("of")).agg(F.sum("n").alias("size"))

    def quartile(q: int) -> Column:
        return F.min(F.when(F.col("up_to") * 4 >= F.col("size") * q, F.col("value"))).cast("double")

    low_high = placed.join(sizes, F.col("key").eqNullSafe(F.col("of"))).groupBy("of").agg(
        quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        "of", (F.col("q1") - F.lit(spread) * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + F.lit(spread) * (F.col("q3") - F.col("q1"))).alias("high"))
    return rows.join(low_high, F.col("key").eqNullSafe(F.col("of")) & (
        (F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))).select(
        "row_id", "key", "value", "event_time", "low", "high")


UNUSUAL_VALUES_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY value) AS place, count(*) OVER (PARTITION BY key) AS n
           FROM (SELECT DISTINCT * FROM keyed_values WHERE value IS NOT NULL)),
     q AS (SELECT key, CAST(max(value) FILTER (WHERE place = (n + 3) // 4) AS DOUBLE) AS q1,
                  CAST(max(value) FILTER (WHERE place = (3 * n + 3) // 4) AS DOUBLE) AS q3 FROM r GROUP BY key)
SELECT row_id, r.key, value, event_time, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM r JOIN q ON r.key IS NOT DISTINCT FROM q.key WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

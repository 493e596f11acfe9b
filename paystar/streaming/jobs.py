"""Streaming jobs over landed raw payment rows.

Every job starts a Structured Streaming query that reads the landing folder,
checkpoints its progress under ``checkpoint`` and writes replay-safe output
below ``out_root`` (see ``paystar.streaming.common``).  A matching
``*_result`` function reads the current result from that output.  Restarting
a stopped query with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.functions.raw import cast_code, cast_id, has_id, parse_amount, parse_date
from paystar.operators.counters import beneficiary_counts_full, first_municipality
from paystar.operators.integrity import check_required_columns, unparseable_staging_rows
from paystar.operators.joins import bounded_broadcast
from paystar.operators.load import LoadError, assign_payment_ids, build_payments, new_beneficiaries, new_municipalities
from paystar.schema import BENEFICIARIES, MONEY_TOTAL, MUNICIPALITIES, Star
from paystar.session import path_exists
from paystar.streaming.common import (
    batch_ids, join_batches, latest_per_key, read_batches, staging_stream, upsert_sink, utc_day, with_earlier, write_batch,
)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _typed_kept(batch: DataFrame) -> DataFrame:
    return batch.where(has_id("beneficiary_id")).select(
        "source_file", "line_no", "received_at", "state", "municipality_name", "beneficiary_name", "tax_id",
        cast_id("beneficiary_id", strict=True).alias("beneficiary_id"),
        parse_date("reference_month", strict=True).alias("reference_month"),
        cast_code("municipality_id", strict=True).alias("municipality_id"),
        parse_amount("amount", strict=True).alias("amount"))


# ---------------------------------------------------------------- beneficiary counter

def stream_beneficiary_counts(spark: SparkSession, source: str, star: Star, out_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the per-municipality counter current as raw rows arrive.

    A person absent from the dimension counts where first sighted: earliest arrival,
    then lowest reference month, then lowest code.  First sightings live in the
    query's state, which also knows in which batch a person or a new code came up, so a
    batch adds its newcomers to the previous counter without reading what earlier
    ones stored.  Only when a later batch places somebody earlier is that person's
    former municipality looked up, to move the count.  Replays rewrite their own
    output, and the result does not depend on how rows were batched.
    """
    base_path, sightings, counts = (f"{out_root}/{t}" for t in ("base_counts", "sightings", "counts"))
    if not path_exists(spark, f"{base_path}/_SUCCESS"):
        beneficiary_counts_full(star).write.mode("overwrite").parquet(base_path)

    stream = staging_stream(spark, source, max_files_per_trigger)
    people = _typed_kept(stream).join(star.beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti")
    places = (stream.select(cast_code("municipality_id", strict=True).alias("municipality_id"))
              .join(bounded_broadcast(star.municipalities.select("municipality_id")), "municipality_id", "left_anti")
              .withColumn("new_code", F.col("municipality_id")))
    # One timestamp holds for a whole batch, and a replayed batch gets the same one again.
    this_batch = F.current_timestamp()
    first = F.min(F.struct("received_at", "reference_month", "municipality_id", "batch_at"))
    seen = (people.select("beneficiary_id", "received_at", "reference_month", "municipality_id", "beneficiary_name", "tax_id")
            .unionByName(places, allowMissingColumns=True).withColumn("batch_at", this_batch)
            .groupBy("beneficiary_id", "new_code").agg(
                first.alias("first"), F.min("batch_at").alias("since"),
                F.min(F.struct("beneficiary_name", F.col("tax_id").isNull().alias("no_tax"), "tax_id")).alias("who")))
    placed = seen.where(F.col("first.batch_at") == this_batch).select(
        "beneficiary_id", "first.received_at", "first.reference_month", "first.municipality_id",
        "who.beneficiary_name", "who.tax_id", (F.col("since") == this_batch).alias("is_new"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sightings, batch_id)
        mine = spark.read.schema(batch.schema).parquet(f"{sightings}/batch_id={batch_id}")
        previous = spark.read.parquet(f"{counts}/batch_id={batch_id - 1}" if batch_id else base_path)
        changes = [mine.select("municipality_id", F.when(F.col("beneficiary_id").isNull(), 0).otherwise(1))]
        moved = mine.where("not is_new").select("beneficiary_id")
        if not moved.isEmpty():
            changes.append(_former_places(spark, sightings, batch_id, moved).select("municipality_id", F.lit(-1)))
        counter = reduce(DataFrame.union, changes, previous.select("municipality_id", "beneficiary_count"))
        write_batch(counter.groupBy("municipality_id").agg(F.sum("beneficiary_count").alias("beneficiary_count")),
                    counts, batch_id)

    return _start(placed.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def _former_places(spark: SparkSession, sightings: str, batch_id: int, people: DataFrame) -> DataFrame:
    """Where each of ``people`` counted before a batch."""
    earlier = spark.read.parquet(sightings).where(F.col("batch_id") < batch_id)
    return first_municipality(earlier.join(people, "beneficiary_id", "left_semi"),
                              ("received_at", "reference_month", "municipality_id"))


def stream_beneficiary_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest counter snapshot (the full counter when no batch has run)."""
    ids = batch_ids(spark, f"{out_root}/counts")
    if not ids:
        return spark.read.parquet(f"{out_root}/base_counts")
    return spark.read.parquet(f"{out_root}/counts/batch_id={ids[-1]}")


def stream_beneficiary_dimension(spark: SparkSession, star: Star, out_root: str) -> DataFrame:
    """The beneficiary dimension with the people the stream has appended."""
    added = read_batches(spark, f"{out_root}/sightings")
    base = star.beneficiaries.select(*BENEFICIARIES.fieldNames())
    if added is None:
        return base
    return base.unionByName(added.where("is_new and beneficiary_id is not null").select(*BENEFICIARIES.fieldNames()))


# ---------------------------------------------------------------- new people

def stream_new_beneficiaries(spark: SparkSession, source: str, beneficiaries: DataFrame, out_root: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """First sighting of every person absent from the dimension, as a stateful aggregation.

    The static dimension is joined to each micro-batch (anti join); state is
    one row per new person, updated rows are upserted per batch.
    """
    rows = (staging_stream(spark, source, max_files_per_trigger).where(has_id("beneficiary_id"))
            .select(cast_id("beneficiary_id", strict=True).alias("beneficiary_id"), "received_at", "source_file",
                    parse_date("reference_month", strict=True).alias("reference_month"),
                    cast_code("municipality_id", strict=True).alias("municipality_id")))
    new = rows.join(beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti")
    agg = new.groupBy("beneficiary_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.min(F.struct("received_at", "source_file")).alias("_f"),
        F.min(F.struct("received_at", "reference_month", "municipality_id")).alias("_m"),
        F.count(F.lit(1)).alias("sightings"))
    out = agg.select("beneficiary_id", "first_received_at", F.col("_f.source_file").alias("first_source_file"),
                     F.col("_m.municipality_id").alias("municipality_id"), "sightings")
    writer = out.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out_root}/new_beneficiaries"))
    return _start(writer, checkpoint, available_now)


def stream_new_beneficiaries_result(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_batches(spark, f"{out_root}/new_beneficiaries")
    if rows is None:
        return spark.createDataFrame([], "beneficiary_id bigint, first_received_at timestamp, "
                                         "first_source_file string, municipality_id int, sightings bigint")
    return latest_per_key(rows, ["beneficiary_id"])


# ---------------------------------------------------------------- delivery monitors

def stream_daily_arrivals(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Rows, skipped rows and typed amount per UTC arrival day and delivered state."""
    kept = has_id("beneficiary_id")
    stream = staging_stream(spark, source, max_files_per_trigger)
    agg = stream.groupBy(utc_day("received_at").alias("arrival_day"), "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~kept).alias("skipped_rows"),
        F.coalesce(F.sum(F.when(kept, parse_amount("amount", strict=True))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("amount"))
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out_root}/daily_arrivals"))
    return _start(writer, checkpoint, available_now)


def stream_daily_arrivals_result(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_batches(spark, f"{out_root}/daily_arrivals")
    if rows is None:
        return spark.createDataFrame([], "arrival_day date, state string, rows bigint, skipped_rows bigint, "
                                         f"amount {MONEY_TOTAL.simpleString()}")
    return latest_per_key(rows, ["arrival_day", "state"])


def stream_monthly_totals(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running spend and rows per state and reference month; late rows update their month."""
    stream = staging_stream(spark, source, max_files_per_trigger).where(has_id("beneficiary_id"))
    agg = stream.groupBy("state", F.trunc(parse_date("reference_month", strict=True), "month").alias("month")).agg(
        F.sum(parse_amount("amount", strict=True)).cast(MONEY_TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("payments"))
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out_root}/monthly_totals"))
    return _start(writer, checkpoint, available_now)


def stream_monthly_totals_result(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_batches(spark, f"{out_root}/monthly_totals")
    if rows is None:
        return spark.createDataFrame([], f"state string, month date, total_amount {MONEY_TOTAL.simpleString()}, payments bigint")
    return latest_per_key(rows, ["state", "month"])


def stream_payment_outliers(spark: SparkSession, source: str, out_root: str, checkpoint: str, factor=2,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Flag raw payments above ``factor`` times their code-and-year mean as rows stream in.

    Each batch stores its typed rows, folds its partial sums into the
    previous statistics snapshot, and raises alerts against the mean so far.
    The final result re-checks every row against the final statistics, so
    early alerts that a later mean contradicts drop out.
    """
    rows_t, stats_t, alerts_t = (f"{out_root}/{t}" for t in ("rows", "stats", "alerts"))
    factor_lit = F.lit(Decimal(str(factor)))

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = _typed_kept(batch).select("source_file", "line_no", "municipality_id", "beneficiary_id", "amount",
                                          F.year("reference_month").alias("ref_year")).persist()
        try:
            write_batch(typed, rows_t, batch_id)
            partial = typed.groupBy("municipality_id", "ref_year").agg(
                F.sum("amount").cast(MONEY_TOTAL).alias("total"), F.count(F.lit(1)).alias("n"))
            if batch_id:
                previous = spark.read.parquet(f"{stats_t}/batch_id={batch_id - 1}")
                partial = previous.unionByName(partial).groupBy("municipality_id", "ref_year").agg(
                    F.sum("total").cast(MONEY_TOTAL).alias("total"), F.sum("n").alias("n"))
            write_batch(partial, stats_t, batch_id)
            stats = spark.read.parquet(f"{stats_t}/batch_id={batch_id}")
            write_batch(_outliers(typed, stats, factor_lit), alerts_t, batch_id)
        finally:
            typed.unpersist()

    stream = staging_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def _outliers(rows: DataFrame, stats: DataFrame, factor: F.Column) -> DataFrame:
    flagged = (rows.join(bounded_broadcast(stats), ["municipality_id", "ref_year"])
               .where(F.col("amount") * F.col("n") > factor * F.col("total")))
    return flagged.select("source_file", "line_no", "municipality_id", "beneficiary_id", "amount",
                          (F.col("total").cast("double") / F.col("n")).alias("municipality_avg")
                          ).dropDuplicates(["source_file", "line_no"])


def stream_payment_outliers_result(spark: SparkSession, out_root: str, factor=2) -> DataFrame:
    ids = batch_ids(spark, f"{out_root}/stats")
    rows = read_batches(spark, f"{out_root}/rows")
    if not ids or rows is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, municipality_id int, "
                                         "beneficiary_id bigint, amount decimal(10,2), municipality_avg double")
    stats = spark.read.parquet(f"{out_root}/stats/batch_id={ids[-1]}")
    return _outliers(rows.drop("batch_id"), stats, F.lit(Decimal(str(factor))))


# ---------------------------------------------------------------- continuous load

def stream_load_star(spark: SparkSession, source: str, star: Star, out_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Load arriving raw rows into the star, exactly once per row.

    Each micro-batch is validated, then writes the municipalities and people
    it adds (relative to the star and all earlier batches), then its
    payments with ids above every earlier id.  Outputs are keyed by batch
    id, so a replayed batch rewrites the same rows with the same ids.  A batch also
    notes the largest id and the number of all payments after it, so only the
    first one reads the star's payments.
    """
    mun_t, ben_t, pay_t, ids_t = (f"{out_root}/{t}" for t in
                                  ("municipalities_added", "beneficiaries_added", "payments", "payment_id_marks"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if unparseable_staging_rows(batch).limit(1).count():
                raise LoadError(f"micro-batch {batch_id} holds values that do not parse")
            municipalities = with_earlier(star.municipalities.select(*MUNICIPALITIES.fieldNames()), mun_t, batch_id)
            beneficiaries = with_earlier(star.beneficiaries.select(*BENEFICIARIES.fieldNames()), ben_t, batch_id)
            added_m = new_municipalities(batch, municipalities).persist()
            added_b = new_beneficiaries(batch, beneficiaries).persist()
            typed = build_payments(batch)
            last = _payment_mark(spark, ids_t, batch_id - 1) if batch_id else _mark_of(star.payments).first()
            payments = assign_payment_ids(typed, last["max_id"]).persist()
            incoming = Star(payments=payments, municipalities=added_m, beneficiaries=added_b)
            if check_required_columns(incoming).where(F.col("violations") > 0).limit(1).count():
                raise LoadError(f"micro-batch {batch_id} breaks required-column or length rules")
            write_batch(added_m, mun_t, batch_id)
            write_batch(added_b, ben_t, batch_id)
            write_batch(payments, pay_t, batch_id, partition_by=("reference_month",))
            write_batch(_mark_of(payments, *last), ids_t, batch_id)
            for table in (mun_t, ben_t):
                join_batches(spark, table, batch_id)
            for df in (added_m, added_b, payments):
                df.unpersist()
        finally:
            batch.unpersist()

    stream = staging_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def _mark_of(payments: DataFrame, max_id: int = 0, rows: int | None = 0) -> DataFrame:
    """Largest id and number of ``payments`` and those before them; the number is NULL if the earlier one is."""
    return payments.agg(F.coalesce(F.max("payment_id"), F.lit(max_id)).cast("bigint").alias("max_id"),
                        (F.lit(rows).cast("bigint") + F.count(F.lit(1))).alias("rows"))


def _payment_mark(spark: SparkSession, table: str, batch_id: int) -> Row:
    """What a batch noted about the payments after it; ``rows`` is NULL in notes that hold the id alone."""
    return spark.read.schema("max_id bigint, rows bigint").parquet(f"{table}/batch_id={batch_id}").first()


def stream_load_star_result(spark: SparkSession, star: Star, out_root: str) -> DataFrame:
    """Final row count of each star table after the streamed load."""
    def added(table: str) -> int:
        rows = read_batches(spark, f"{out_root}/{table}")
        return 0 if rows is None else rows.count()

    marks = f"{out_root}/payment_id_marks"
    marked = batch_ids(spark, marks)
    # A load that stopped within a batch may have stored its payments without noting them.
    complete = marked and marked == batch_ids(spark, f"{out_root}/payments")
    payments = _payment_mark(spark, marks, marked[-1])["rows"] if complete else None
    if payments is None:
        payments = star.payments.count() + added("payments")
    counts = [("municipalities", star.municipalities.count() + added("municipalities_added")),
              ("beneficiaries", star.beneficiaries.count() + added("beneficiaries_added")),
              ("payments", payments)]
    return spark.createDataFrame(counts, "table_name string, rows_after bigint")


# Reference statements for DuckDB over tables registered under their own names:
# the final result of each stream equals these batch statements.
_KEPT = "beneficiary_id IS NOT NULL AND beneficiary_id <> ''"

STREAM_DAILY_ARRIVALS_SQL = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, state, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE NOT ({_KEPT}) OR beneficiary_id IS NULL) AS skipped_rows,
       COALESCE(SUM(replace(amount, ',', '.')::DECIMAL(10,2)) FILTER (WHERE {_KEPT}), 0)::DECIMAL(20,2) AS amount
FROM payment_staging GROUP BY ALL
"""

STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT state, date_trunc('month', strptime(reference_month, '%Y-%m-%d'))::DATE AS month,
       SUM(replace(amount, ',', '.')::DECIMAL(10,2)) AS total_amount, COUNT(*) AS payments
FROM payment_staging WHERE {_KEPT} GROUP BY ALL
"""

STREAM_NEW_BENEFICIARIES_SQL = f"""
WITH t AS (SELECT beneficiary_id::BIGINT AS bid, received_at, source_file,
                  strptime(reference_month, '%Y-%m-%d')::DATE AS rm, municipality_id::INT AS code
           FROM payment_staging WHERE {_KEPT})
SELECT bid AS beneficiary_id, MIN(received_at) AS first_received_at,
       arg_min(source_file, (received_at, source_file)) AS first_source_file,
       arg_min(code, (received_at, rm, code)) AS municipality_id, COUNT(*) AS sightings
FROM t WHERE bid NOT IN (SELECT beneficiary_id FROM beneficiaries) GROUP BY bid
"""

STREAM_PAYMENT_OUTLIERS_SQL = f"""
WITH t AS (SELECT source_file, line_no, municipality_id::INT AS municipality_id, beneficiary_id::BIGINT AS beneficiary_id,
                  replace(amount, ',', '.')::DECIMAL(10,2) AS amount, year(strptime(reference_month, '%Y-%m-%d')) AS y
           FROM payment_staging WHERE {_KEPT}),
s AS (SELECT municipality_id, y, SUM(amount) AS total, COUNT(*) AS n FROM t GROUP BY ALL)
SELECT DISTINCT t.source_file, t.line_no, t.municipality_id, t.beneficiary_id, t.amount, s.total::DOUBLE / s.n AS municipality_avg
FROM t JOIN s USING (municipality_id, y) WHERE t.amount * s.n > 2 * s.total
"""


def _stream_counts_sql() -> str:
    from paystar.operators.counters import _delta_sql
    return _delta_sql("received_at, rm, code")


STREAM_BENEFICIARY_COUNTS_SQL = _stream_counts_sql()


def _stream_load_sql() -> str:
    from paystar.operators.load import LOAD_STAR_SQL
    return f"SELECT table_name, rows_after FROM ({LOAD_STAR_SQL})"


STREAM_LOAD_STAR_SQL = _stream_load_sql()

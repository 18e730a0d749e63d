"""Labelling days with a chat model: requests, replies and the enriched table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.operators import labelling, replies
from meteoseries.operators.daily import get_latest_days
from meteoseries.operators.prompts import PromptSettings, chat_requests
from meteoseries.operators.skew import Lookup, deduplicate_by_id
from meteoseries.plans import enrichment
from meteoseries.plans.runs import Run
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.schemas import DAY_KEY
from meteoseries.sources.chat_models import ChatModel, OfflineChatModel, ReplayChatModel
from meteoseries.sources.datasets import read_dataset


def latest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days to label: the latest 30 daily rows for each location."""
    return get_latest_days(
        read_dataset(spark, folder, "daily_history"), labelling.LABELLED_DAYS
    )


LATEST_DAYS_SQL = f"SELECT * EXCLUDE (seq) FROM {sql.latest_daily_rows(30)}"


def build_requests(
    spark: SparkSession, folder: str, *, settings: PromptSettings = PromptSettings()
) -> DataFrame:
    """Batch all daily rows into chat requests that ask for a label and a short French summary per day."""
    return chat_requests(read_dataset(spark, folder, "daily_history"), settings)


def call_model(
    spark: SparkSession,
    folder: str,
    *,
    model: ChatModel = OfflineChatModel(needs_temperature=True),
    settings: PromptSettings = PromptSettings(),
) -> DataFrame:
    """Label the full daily history with batched model calls, persisting each reply once before it is parsed."""
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    labelled = enrichment.label_history(warehouse, Run(), model, settings)
    return labelled.select(
        "location_id", "day_utc", "batch_no", "label", "summary", "failed"
    )


CALL_MODEL_SQL = """
    WITH batched AS (
        SELECT *, ((row_number() OVER (PARTITION BY location_id ORDER BY day_utc DESC) - 1) // 30)::INT AS batch_no
        FROM daily_history)
    SELECT location_id, day_utc::DATE::VARCHAR AS day_utc, batch_no,
        CASE WHEN NOT failed THEN if(total_precipitation > 1, 'rainy', 'clear') END AS label,
        CASE WHEN NOT failed THEN 'Jour ' || day_utc::DATE END AS summary, failed
    FROM (SELECT *, count(avg_temp_2m) OVER (PARTITION BY location_id, batch_no) = 0 AS failed FROM batched)"""


def unwrap_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the message content from each saved reply, or return an error code if there is none."""
    unwrapped = replies.unwrap(
        deduplicate_by_id(read_dataset(spark, folder, "model_replies"), "reply_id")
    )
    return unwrapped.select("reply_id", "location_id", "error", "content")


UNWRAP_REPLIES_SQL = (
    f"SELECT reply_id, location_id, error, content FROM {sql.UNWRAPPED_REPLIES}"
)


def check_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON array from plain, code-fenced or prose-wrapped replies and validate its length."""
    validated = replies.check(read_dataset(spark, folder, "model_replies"))
    return validated.select(
        "reply_id", "location_id", "n_rows", "n_items", "verdict"
    ).distinct()


CHECK_REPLIES_SQL = (
    f"SELECT reply_id, location_id, n_rows, n_items, verdict FROM {sql.CHECKED_REPLIES}"
)


def extract_reply_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid replies into one row per labelled day. Invalid replies are quarantined with their verdict."""
    saved_replies = read_dataset(spark, folder, "model_replies")
    items = enrichment.sort_out_replies(
        create_scratch_warehouse(spark, folder), saved_replies
    )
    return items.select("reply_id", "pos", "location_id", *replies.ITEM_FIELDS)


EXTRACT_REPLY_ITEMS_SQL = f"SELECT * EXCLUDE (requested_at) FROM {sql.REPLY_ITEMS}"


def daily_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label each location's latest days by replaying its latest saved reply, and return the enriched table."""
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    run = Run()
    warehouse.enriched.replace(read_dataset(spark, folder, "enriched_days"))
    enrichment.label_newest_days(
        warehouse, run, ReplayChatModel(read_dataset(spark, folder, "model_replies"))
    )
    outcomes = run.recorded(warehouse.labelling_outcomes)
    refresh_status = outcomes.select(
        "location_id", F.col("failure").isNull().alias("refreshed")
    )
    return (
        Lookup(refresh_status, ["location_id"])
        .onto(warehouse.enriched.read(), "left")
        .fillna(False, "refreshed")
    )


DAILY_ENRICHMENT_JOB_SQL = f"""
    WITH days AS (
        SELECT * REPLACE (day_utc::DATE::VARCHAR AS day_utc), count(*) OVER (PARTITION BY location_id) AS n_rows
        FROM {sql.latest_daily_rows(30)}),
    answers AS (SELECT location_id, n_rows, reply_id FROM {sql.latest_reply()} WHERE verdict = 'ok'),
    fresh AS (
        SELECT location_id, day_utc, {sql.DAILY_VALUES}, label, summary, true AS refreshed
        FROM days JOIN answers USING (location_id, n_rows)
        LEFT JOIN {sql.REPLY_ITEMS} USING (location_id, reply_id, day_utc))
    FROM fresh UNION ALL SELECT *, false FROM enriched_days ANTI JOIN fresh USING (location_id)"""


def resume_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a labelling run twice from its saved replies, and report the reused replies and new call counts."""
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    enrichment.import_replies(warehouse, read_dataset(spark, folder, "model_replies"))
    restarts = Run(), Run()
    for run in restarts:
        enrichment.label_newest_days(
            warehouse, run, OfflineChatModel(), reuse_since=datetime.min
        )

    is_imported = F.col("request_id").isNull()
    outcomes = (
        restarts[-1]
        .recorded(warehouse.labelling_outcomes)
        .withColumnRenamed("reply_id", "used_id")
    )
    calls = warehouse.reply_journal.read().select(
        "location_id", "reply_id", "request_id"
    )
    return (
        Lookup(outcomes, ["location_id"])
        .onto(calls)
        .groupBy("location_id", "n_rows")
        .agg(
            F.count_distinct(F.when(is_imported, F.col("reply_id"))).alias(
                "saved_replies"
            ),
            F.max(
                F.when(
                    is_imported & (F.col("reply_id") == F.col("used_id")),
                    F.col("reply_id"),
                )
            ).alias("reply_id"),
            F.count_if(~is_imported).alias("new_calls"),
            F.max("n_items").alias("answered_rows"),
        )
    )


RESUME_ENRICHMENT_JOB_SQL = f"""
    SELECT location_id, needed.n_rows, count(reply_id) AS saved_replies,
        arg_max(reply_id, (requested_at, reply_id)) FILTER (verdict = 'ok' AND r.n_rows = needed.n_rows) AS reply_id,
        (count(*) FILTER (verdict = 'ok' AND r.n_rows = needed.n_rows) = 0)::BIGINT AS new_calls,
        needed.n_rows AS answered_rows
    FROM (SELECT location_id, least(count(*), 30)::INT AS n_rows FROM daily_history GROUP BY ALL) needed
    LEFT JOIN {sql.CHECKED_REPLIES} r USING (location_id)
    GROUP BY location_id, needed.n_rows"""


def pending_label_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return new, changed or unlabelled days among each location's latest 30, to avoid paying for redundant calls."""
    daily, enriched = (
        read_dataset(spark, folder, name) for name in ("daily_history", "enriched_days")
    )
    return (
        labelling.with_stored_labels(daily, enriched)
        .filter("reason IS NOT NULL")
        .select(*DAY_KEY, "reason")
    )


PENDING_LABEL_DAYS_SQL = f"""
    SELECT d.location_id, d.day_utc,
        CASE WHEN count(e.location_id) = 0 THEN 'new'
            WHEN NOT bool_or(d.measures IS NOT DISTINCT FROM e.measures) THEN 'changed'
            WHEN count(*) FILTER (d.measures IS NOT DISTINCT FROM e.measures AND label IN {sql.ALLOWED_LABELS}) = 0
                THEN 'unlabelled' END AS reason
    FROM (SELECT *, [{sql.DAILY_VALUES}] AS measures FROM {sql.latest_daily_rows(30)}) d
    LEFT JOIN (SELECT *, [{sql.DAILY_VALUES}] AS measures FROM enriched_days) e
        ON e.location_id = d.location_id AND e.day_utc = d.day_utc::DATE::VARCHAR
    GROUP BY d.location_id, d.day_utc HAVING reason IS NOT NULL"""


def incremental_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Update the enriched table incrementally, calling the offline model only for pending days."""
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    warehouse.enriched.replace(read_dataset(spark, folder, "enriched_days"))
    enrichment.label_pending_days(warehouse, Run(), OfflineChatModel())
    return warehouse.enriched.read()


INCREMENTAL_ENRICHMENT_JOB_SQL = f"""
    WITH days AS (
        SELECT * REPLACE (day_utc::DATE::VARCHAR AS day_utc), [{sql.DAILY_VALUES}]::VARCHAR AS measures
        FROM {sql.latest_daily_rows(30)}),
    still_good AS (
        SELECT location_id, day_utc, [{sql.DAILY_VALUES}]::VARCHAR AS measures, label, summary
        FROM enriched_days WHERE label IN {sql.ALLOWED_LABELS}
        QUALIFY row_number() OVER (PARTITION BY location_id, day_utc, measures ORDER BY label DESC, summary DESC) = 1)
    SELECT location_id, day_utc, {sql.DAILY_VALUES},
        coalesce(s.label, if(total_precipitation > 1, 'rainy', 'clear')) AS label,
        if(s.label IS NULL, 'Jour ' || day_utc, summary) AS summary
    FROM days LEFT JOIN still_good s USING (location_id, day_utc, measures)
    UNION ALL
    FROM enriched_days ANTI JOIN days USING (location_id)"""


def label_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure label consistency across repeated calls for the same day, and return the most frequent label."""
    return replies.label_stability(read_dataset(spark, folder, "model_replies"))


LABEL_STABILITY_SQL = f"""
    SELECT location_id, day_utc, count(*) AS votes, count(DISTINCT label)::INT AS n_labels,
        first(label ORDER BY alike DESC, label) AS top_label, max(alike) / count(*) AS agreement,
        last(label ORDER BY requested_at, reply_id, pos) AS latest_label
    FROM (
        SELECT *, count(*) OVER (PARTITION BY location_id, day_utc, label) AS alike
        FROM {sql.REPLY_ITEMS} WHERE day_utc IS NOT NULL AND label IN {sql.ALLOWED_LABELS})
    GROUP BY location_id, day_utc"""


def model_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, failures and token usage per model and day to track labelling cost and wasted tokens."""
    return replies.usage(read_dataset(spark, folder, "model_replies"))


MODEL_USAGE_REPORT_SQL = f"""
    SELECT model_name, requested_at::DATE::TIMESTAMP AS day_utc, count(*) AS calls,
        count(*) FILTER (good) AS good_calls, sum(if(good, n_rows, 0))::BIGINT AS labelled_days,
        count(*) FILTER ((document ->> '$.choices[0].finish_reason') = 'length') AS cut_off,
        sum(tokens[1])::BIGINT AS prompt_tokens, sum(tokens[2])::BIGINT AS completion_tokens,
        sum(if(good, 0, list_sum(tokens)))::BIGINT AS wasted_tokens
    FROM (
        SELECT *, verdict = 'ok' AS good, coalesce([
            if(json_type(number) IN ('BIGINT', 'UBIGINT'), number::BIGINT, 0)
            FOR number IN json_extract(document, ['$.usage.prompt_tokens', '$.usage.completion_tokens'])
        ], [0, 0]) AS tokens
        FROM {sql.CHECKED_REPLIES})
    GROUP BY ALL"""


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the model's labels against the dashboard's rule-based labels for the same days."""
    return labelling.agreement_with_rules(read_dataset(spark, folder, "enriched_days"))


LABEL_AGREEMENT_SQL = f"""
    SELECT rule_label, label AS model_label, count(*) AS n_days, count(DISTINCT location_id) AS n_locations,
        count(*) / sum(count(*)) OVER (PARTITION BY rule_label) AS share,
        coalesce(rule_label = label, false) AS agrees
    FROM (SELECT *, {sql.RULE_LABEL} AS rule_label FROM enriched_days) GROUP BY rule_label, label"""

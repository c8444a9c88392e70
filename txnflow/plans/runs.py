"""Processing runs over the tables: one batch, its ledger, log and result files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.operators import ledger as ledger_ops
from txnflow.operators import stats, validation
from txnflow.plans.landing import Landing, due_contents, inbox_records
from txnflow.plans.processing import BatchPipeline, StoppedRun
from txnflow.session import new_work_dir
from txnflow.sinks.results import read_result, write_single_csv
from txnflow.sources.stored import read_or_empty
from txnflow.tables import Tables, stored

# The query run when the caller gives none.
AMOUNTS_BY_CURRENCY_AND_MONTH = """
SELECT currency, date_trunc('MONTH', sent_at) AS month, count(*) AS transactions, sum(amount) AS amount
FROM transactions
GROUP BY ALL
"""


def _pipeline(spark: SparkSession, folder: str, name: str) -> tuple[BatchPipeline, Tables]:
    t = Tables(spark, folder)
    return BatchPipeline(spark, new_work_dir(spark, name), base_ledger=t.file_ledger), t


def process_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One processing run over the pending objects; returns the published statistics."""
    pipeline, t = _pipeline(spark, folder, "process-batch")
    objects = t.landed_objects.unionByName(t.recent_objects)
    return pipeline.run(objects, t.landed_records.unionByName(t.recent_records))


def inbox_to_result(spark: SparkSession, folder: str) -> DataFrame:
    """Land every due inbox file, then process what landed; returns the published statistics."""
    pipeline, t = _pipeline(spark, folder, "inbox-to-result")
    landing = Landing(spark, f"{pipeline.root}/landing", t.file_ledger)
    records = inbox_records(t)
    plan = landing.plan(due_contents(records, t.file_ledger)).withColumn("route", F.lit("chunk"))
    landing.land(plan, records)
    objects = landing.parts().select("landed_name", F.col("path").alias("source_path"),
                                     F.current_timestamp().alias("landed_at"))
    return pipeline.run(objects, landing.text_records(), typed_rows=landing.landed_rows(), whole_sources=True)


def rerun_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after its result and rerun: the statuses it finally commits."""
    pipeline, t = _pipeline(spark, folder, "rerun")
    try:
        pipeline.run(t.landed_objects, t.landed_records, stop_after="result")
    except StoppedRun:
        pass
    pipeline.run(t.landed_objects, t.landed_records)
    return pipeline.own_ledger().select(F.col("path").alias("landed_name"), "status")


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs started at once, and one more for what they left: the statistics of all results that they stored."""
    pipeline, t = _pipeline(spark, folder, "overlapping")
    both = t.landed_objects.unionByName(t.recent_objects), t.landed_records.unionByName(t.recent_records)
    started = Barrier(2)

    def one(_: int) -> None:
        started.wait()
        BatchPipeline(spark, pipeline.root, pipeline.base_ledger).run(*both)

    with ThreadPoolExecutor(2) as threads:
        list(threads.map(one, range(2)))
    pipeline.run(*both)
    results = [stats.published_result_to_state(pipeline.result(b)) for b in pipeline.committed()]
    none = spark.createDataFrame([], schemas.STATE)
    return stats.merge_stats(reduce(DataFrame.unionByName, results, none))


def legacy_cutover(spark: SparkSession, folder: str) -> DataFrame:
    """Take over text ledgers and a published result, and process every object that they don't name.

    Returns the published result updated with the new rows, as written to one CSV file.
    """
    t = Tables(spark, folder)
    root = new_work_dir(spark, "cutover")
    saved = t.ledger_texts.agg(F.max("saved_at")).first()[0]
    imported = stored(ledger_ops.text_import(t.ledger_texts).select(
        "path", "status", F.lit(None).cast("string").alias("landed_name"), F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(saved).cast("timestamp").alias("recorded_at")), "imported-ledger")
    pipeline = BatchPipeline(spark, root, base_ledger=imported)
    pipeline.run(t.landed_objects.unionByName(t.recent_objects), t.landed_records.unionByName(t.recent_records))
    path = f"{root}/published"
    write_single_csv(stats.merge_with_published(t.published_results, pipeline.state()), path)
    return read_result(spark, path)


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one run: existing rows, then one outcome row per pending object."""
    pipeline, t = _pipeline(spark, folder, "ledger-append")
    pipeline.run(t.landed_objects.unionByName(t.recent_objects), t.landed_records.unionByName(t.recent_records))
    return pipeline.ledger()


def activity_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Activity entries added by one run, one per pending object."""
    pipeline, t = _pipeline(spark, folder, "log-append")
    pipeline.run(t.landed_objects, t.landed_records)
    return pipeline.log()


def batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows of pending objects, ERROR objects left out entirely."""
    t = Tables(spark, folder)
    pending = ledger_ops.pending_files(t.landed_objects, t.file_ledger).select("landed_name")
    records = t.landed_records.join(pending, "landed_name", "left_semi")
    return validation.transaction_rows(records)


def result_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The published result written as one headered CSV file and read back."""
    result = Tables(spark, folder).published_results.select(*[f.name for f in schemas.RESULT.fields])
    path = f"{new_work_dir(spark, 'results')}/batch_id=1"
    write_single_csv(result, path)
    return read_result(spark, path)


def result_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The previous result, or an empty table with the result schema when there is none."""
    return read_or_empty(spark, f"{folder.rstrip('/')}/published_results.parquet", schemas.RESULT)


def run_named_query(spark: SparkSession, transactions: DataFrame, sql_text: str, name: str,
                    results_root: str) -> DataFrame:
    """Run ``sql_text`` over the ``transactions`` view, save it as result ``name``, read it back."""
    transactions.createOrReplaceTempView("transactions")
    result = spark.sql(sql_text)
    path = f"{results_root.rstrip('/')}/{name}"
    write_single_csv(result, path)
    return read_result(spark, path, result.schema)


def named_query(spark: SparkSession, folder: str, sql_text: str = AMOUNTS_BY_CURRENCY_AND_MONTH,
                name: str = "result") -> DataFrame:
    """A caller's SQL over the transaction rows of PROCESSED objects, saved under ``name``."""
    rows = validation.transaction_rows(Tables(spark, folder).landed_records)
    return run_named_query(spark, rows, sql_text, name, new_work_dir(spark, "named"))

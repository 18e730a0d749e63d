"""Verify that operators return the same rows when shuffle outputs and cached blocks are lost mid-stage."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Event

import pyarrow.parquet as pq
import pytest

from meteoseries.llm.near_duplicates import find_near_duplicates
from meteoseries.llm.personal_data import sanitise
from meteoseries.llm.quality import evaluate_quality
from meteoseries.llm.queries import BYTE_TOKENIZER
from meteoseries.llm.scratch import settings
from meteoseries.llm.sharding import assign_shards
from meteoseries.llm.substring_dedup import remove_repeated_passages
from meteoseries.llm.token_counts import count_tokens
from meteoseries.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import document_table, replace_words, prose, with_edge_case_rows

OPERATORS = {
    "shards": partial(assign_shards, shards=5),
    "near_duplicates": find_near_duplicates,
    "quality": lambda docs: evaluate_quality(docs).drop("outliers"),
    "personal_data": lambda docs: sanitise(docs).drop("spans"),
    "token_counts": lambda docs: count_tokens(
        docs, vocabulary_path(BYTE_TOKENIZER), chunk_chars=300
    ),
    "passages": remove_repeated_passages,
}


def any_stage_retried(spark, stage_ids):
    return any(
        info and info.currentAttemptId
        for info in map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )


@contextmanager
def losing_outputs(spark):
    """Drop all shuffle outputs and cached blocks once per stage, and yield the set of affected stage IDs.

    No faults are injected during a stage retry, since Spark aborts a stage after four failed attempts.
    """
    sc = spark.sparkContext
    stage_ids = set()
    stop_event = Event()
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()

    def inject_faults():
        while not stop_event.wait(0.002):
            active_ids = set(status_tracker.getActiveStageIds())
            if active_ids - stage_ids and not any_stage_retried(spark, active_ids):
                stage_ids.update(active_ids)
                map_output_tracker.removeOutputsOnHost(host)
                for rdd in sc._jsc.getPersistentRDDs().values():
                    rdd.unpersist(False)

    # Use more tasks than cores so some tasks in a stage read the original outputs and others read recomputed ones.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism + 4),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield stage_ids
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # The name and email address are fake.
    texts = [prose(120, i) for i in range(30)]
    texts += [replace_words(text, 1, 0) for text in texts[:5]] + [texts[5]] * 10
    texts += [f"{prose(60, 100 + i)} Zorblat z@mail.example" for i in range(3)]
    rows = with_edge_case_rows(list(enumerate(texts))) + [(7, texts[7])] * 12
    data_dir = tmp_path_factory.mktemp("documents")
    for part in range(3):
        pq.write_table(document_table(rows[part::3]), data_dir / f"{part}.parquet")
    return spark.read.parquet(str(data_dir))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, docs, operator):
    expected = operator(docs).collect()
    # A fault may be injected too late to have an effect, so rerun until one triggers a stage retry.
    for _ in range(10):
        with losing_outputs(spark) as stage_ids:
            assert_rows_equal(operator(docs), expected)
        if any_stage_retried(spark, stage_ids):
            return
    pytest.fail("no stage had to run again")

"""Check that jobs return the same results when every Python task fails once midway and is retried."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from pricemend.llm import queries
from pricemend.llm.frames import stage
from tests.helpers import assert_same_rows


def fail_first_attempt(func):
    """Wrap ``func`` so that each task's first attempt fails after yielding one batch."""

    def wrapper(batches):
        for batch in func(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure made up for the test")

    return wrapper


def normalize_result(df):
    """Drop the run-specific ``folder`` column and cast arrays to strings so that rows can be sorted."""
    array_casts = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return stage(df.withColumns(array_casts).drop("folder"))


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, queries.language_model_scores, queries.texts_without_repeats],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, small_dir, monkeypatch, job):
    expected_df = normalize_result(job(spark, small_dir))
    map_in_arrow = type(expected_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        return map_in_arrow(df, fail_first_attempt(func), schema)

    monkeypatch.setattr(type(expected_df), "mapInArrow", flaky_map_in_arrow)
    assert not expected_df.isEmpty()
    assert_same_rows(normalize_result(job(spark, small_dir)), expected_df)

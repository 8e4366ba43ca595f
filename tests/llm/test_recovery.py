"""Tests that task retries and resumed pipelines produce the same results as uninterrupted runs."""

from itertools import islice

import pytest
from pyspark import TaskContext

import corpus_pipeline
from fleetcarbon.llm import queries
from tests.llm.corpus import to_multiset


def fail_first_attempt(func, failure_point, log_dir):
    """Wrap a mapInArrow function so each task's first attempt fails "midway" through its input or "at the end"."""

    def inject_failure(context):
        (log_dir / str(context.taskAttemptId())).touch()
        raise OSError("Lost on purpose")

    def fail_after_first_batch(batches, context):
        yield from islice(batches, 1)
        inject_failure(context)

    def wrapper(batches):
        context = TaskContext.get()
        is_first_attempt = context.attemptNumber() == 0
        yield from func(
            fail_after_first_batch(batches, context)
            if is_first_attempt and failure_point == "midway"
            else batches
        )
        if is_first_attempt:
            inject_failure(context)

    return wrapper


@pytest.mark.parametrize(
    "query", [queries.web_archive_records, queries.packed_token_ids]
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, small_city, monkeypatch, tmp_path_factory, query
):
    baseline_df = query(spark, small_city)
    expected = to_multiset(baseline_df)
    dataframe_cls = type(baseline_df)
    original_map_in_arrow = dataframe_cls.mapInArrow
    for failure_point in ("midway", "at the end"):
        log_dir = tmp_path_factory.mktemp("failures")

        def flaky_map_in_arrow(df, func, schema):
            return original_map_in_arrow(
                df, fail_first_attempt(func, failure_point, log_dir), schema
            )

        monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
        assert to_multiset(query(spark, small_city)) == expected
        assert any(log_dir.iterdir())


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small_city, city, stop_at, tmp_path, capsys
):
    def list_part_files():
        return set(tmp_path.glob("*/part-*"))

    with pytest.raises(stop_at("write", "decontamination")):
        corpus_pipeline.run(spark, small_city, str(tmp_path))
    files_before_resume = list_part_files()
    corpus_pipeline.main([small_city, str(tmp_path)])
    files_after_resume = list_part_files()
    assert files_before_resume and files_before_resume < files_after_resume
    assert "near_duplicates" in capsys.readouterr().out

    assert to_multiset(
        corpus_pipeline.run(spark, small_city, str(tmp_path))
    ) == to_multiset(corpus_pipeline.run(spark, small_city))
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, city, str(tmp_path))
    assert list_part_files() == files_after_resume

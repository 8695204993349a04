"""Test cluster behavior: results survive executor loss, and some jobs run without Python on the executors."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.llm.samples import collect_by_doc_id
from wokflow.cli import discover_jobs, main
from wokflow.llm import jobs, token_shards


@pytest.fixture
def without_python(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")


@pytest.mark.parametrize(
    "job", [jobs.document_quality, jobs.source_mix, jobs.benchmark_contamination]
)
def test_job_runs_without_python_workers(spark, corpus, texts, without_python, job):
    assert len(job(spark, corpus).collect()) == len(texts)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], discover_jobs(jobs))
    assert discover_jobs(jobs).keys() <= set(capsys.readouterr().out.split())


def test_chat_transcripts_cli_runs_without_python_workers(
    without_python, tmp_path, out_dir
):
    # This conversation is synthetic.
    turns = {"conv_id": [1], "turn": [0], "role": ["user"], "text": ["Hi"]}
    pq.write_table(pa.table(turns), tmp_path / "conversations.parquet")
    pq.write_table(
        pa.table({"name": ["find"], "parameters": ["{}"]}), tmp_path / "tools.parquet"
    )
    main(
        ["chat_transcripts", "--input", str(tmp_path), "--result", out_dir],
        discover_jobs(jobs),
    )
    assert pq.read_table(out_dir)["json"].to_pylist() == [
        '{"items":[{"content":"Hi","role":"user","type":"message"}]}'
    ]


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.token_counts])
def test_result_is_unchanged_after_shuffle_output_loss(spark, corpus, job):
    result_df = job(spark, corpus)
    expected = collect_by_doc_id(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_by_doc_id(result_df) == expected


def test_task_failure_after_shard_write_leaves_no_orphan_files(
    spark, corpus, out_dir, monkeypatch
):
    expected = collect_by_doc_id(jobs.token_shards(spark, corpus))
    write_shard = token_shards._write_shard

    def write_then_fail_first_attempt(*args):
        result = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")
        return result

    monkeypatch.setattr(token_shards, "_write_shard", write_then_fail_first_attempt)
    assert collect_by_doc_id(jobs.token_shards(spark, corpus, out_dir)) == expected
    shard_files = {
        row.file
        for row in token_shards.read_manifest(
            spark, f"{out_dir}/token_shards"
        ).collect()
    }
    assert {path.name for path in Path(out_dir, "token_shards").iterdir()} == {
        "manifest",
        *shard_files,
    }

"""CLI tests, run in-process with the test Spark session."""

from __future__ import annotations

import pytest

from shoptrail import cli
from shoptrail.jobs import results, session_table
from shoptrail.plans import available_queries
from shoptrail.streaming.ad_counts import summarize_ad_report
from tests.support import assert_matches_sql, collect_sorted


def test_task_writes_table_and_show_prints_it(store, awkward_dir, capsys):
    cli.main(
        ["task", "top-categories", "1", "--data", awkward_dir, "--target", store.path]
    )
    assert_matches_sql(
        store.table(results.TOP_CATEGORIES).read(), "top_categories", awkward_dir
    )
    cli.main(["show", "top10_category", "--target", store.path])
    assert "click_count" in capsys.readouterr().out


def test_invalid_task_exits_with_error_message(store, awkward_dir):
    with pytest.raises(SystemExit, match="task 13 is invalid: startAge"):
        cli.main(
            [
                "task",
                "session-report",
                "13",
                "--data",
                awkward_dir,
                "--target",
                store.path,
            ]
        )


def test_loaded_log_lines_can_feed_downstream_job(store, awkward_dir):
    path_args = ["--data", awkward_dir, "--target", store.path]
    cli.main(["load", "log-lines", *path_args])
    source_args = ["--source", "user_visit_action", f"{store.path}/user_visit_action"]
    cli.main(["load", "sessions", "--dates", "2025-03-22", *source_args, *path_args])
    actions_df = (
        store.open("user_visit_action").read(["2025-03-22"]).dropna(subset="session_id")
    )
    sessions_df = store.table(session_table.SESSIONS).read()
    assert (
        collect_sorted(sessions_df, "session_id", "step_length")
        == collect_sorted(actions_df.groupBy("session_id").count())
        != []
    )


def test_stream_processes_available_data_and_stops(store, awkward_dir):
    cli.main(["stream", "ad-report", "--data", awkward_dir, "--target", store.path])
    assert_matches_sql(summarize_ad_report(store), "ad_realtime_report", awkward_dir)


def test_query_writes_result_to_output_directory(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "retention")
    cli.main(["query", "user_retention", "--data", awkward_dir, "--output", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), "user_retention", awkward_dir)


def test_options_are_passed_to_job_and_table_is_published(
    spark, store, awkward_dir, namespace
):
    cli.main(
        [
            "task",
            "top-categories",
            "1",
            "--k",
            "2",
            "--data",
            awkward_dir,
            "--target",
            store.path,
        ]
    )
    cli.main(["publish", "top10_category", "--target", store.path, "--to", namespace])
    assert collect_sorted(
        spark.table(f"{namespace}.top10_category"), "task_id", "rank"
    ) == [(1, 1), (1, 2)]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("task page-conversion 3 --seed 7", "--seed does not apply"),
        ("stream page-conversion", "needs --task-id"),
    ],
)
def test_rejects_unsupported_or_missing_job_options(
    spark, store, awkward_dir, command, message
):
    with pytest.raises(SystemExit, match=message):
        cli.main([*command.split(), "--data", awkward_dir, "--target", store.path])


def test_every_query_is_listed_with_a_summary(capsys):
    cli.main(["queries"])
    listing = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listing.keys() == available_queries().keys()


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "command",
    [
        "backlog",
        *(f"task {job} 3" for job in cli.TASK_JOBS),
        *(f"load {table}" for table in cli.LOADS),
        *(f"stream {job} --task-id 3" for job in cli.STREAMS),
    ],
)
def test_every_command_runs(store, awkward_dir, command):
    cli.main([*command.split(), "--data", awkward_dir, "--target", store.path])

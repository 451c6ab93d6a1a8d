"""Test the CLI end to end, from stored responses to a report and a compacted table."""

import pytest

from skytally.cli import main
from skytally.queries.catalog import catalog
from skytally.queries.sql import render_statement
from tests.support import collect_sorted_rows, run_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


def test_ingest_requires_transport_option(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--root", "anywhere"])
    assert "--broker --topic-folder --archive" in capsys.readouterr().err


def test_commands_run_end_to_end(spark, sample_dir, tmp_path, capsys):
    transport_args = [
        "--topic-folder",
        f"{tmp_path}/topics",
        "--flights-topic",
        "positions",
    ]
    root_args = ["--root", f"{tmp_path}/landed"]
    main(["publish", "--data", sample_dir, *transport_args])
    main(["ingest", *root_args, *transport_args])
    main(["report", *root_args, "--output", f"{tmp_path}/report"])
    main(
        [
            "query",
            "busiest_airline",
            "--data",
            root_args[1],
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    main(
        [
            "compact",
            *root_args,
            "--output",
            f"{tmp_path}/compacted",
            "--hours",
            "2000-01-01T00",
            "2999-01-01T00",
        ]
    )
    main(["merge", "--output", f"{tmp_path}/compacted", *transport_args])
    main(
        [
            "upsert",
            "flights",
            *root_args,
            "--output",
            f"{tmp_path}/states",
            *transport_args,
        ]
    )
    main(["refresh", *root_args, "--output", f"{tmp_path}/hourly"])
    main(
        [
            "follow",
            "zone-traffic",
            *root_args,
            "--output",
            f"{tmp_path}/live",
            *transport_args,
        ]
    )

    _, expected = run_sql(sample_dir, render_statement("feed_to_report"))
    for result_dir in ("report/busiest_airline", "answer"):
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{result_dir}")) == [
            row[:2] for row in expected
        ]
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == expected[0][2]
    assert all(
        spark.read.parquet(f"{tmp_path}/{output_dir}/summary").count()
        for output_dir in ("hourly", "live")
    )

    stdout = capsys.readouterr().out
    query_names = [query_dir.name for query_dir in (tmp_path / "report").iterdir()]
    assert len(query_names) == 8 and all(
        query_name in stdout for query_name in query_names
    )
    assert "added 0 observations" in stdout
    assert "kept" in stdout and "inserted" not in stdout

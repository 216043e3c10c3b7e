"""Tests for raw file readers, scratch tables and the CLI. All malformed lines are synthetic."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from rookwork import cli
from rookwork.plans import chess, students, trajectories
from rookwork.session import run_concurrently
from rookwork.sources import files, landing, storage
from rookwork.sources.datasets import read_quarantine
from rookwork.sources.lines import read_folder
from rookwork.sources.tables import read_table
from rookwork.warehouse.archives import split_archives
from tests.chess_data import API_BASE_URL, game
from tests.support import (
    assert_same_rows,
    get_final_plan,
    frame,
    count_scanned_rows,
    write,
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 1501)]
    write(tmp_path / "raw" / "b.txt", "\n".join(lines))
    write(tmp_path / "raw" / "a.txt", "only\n")
    expected = [
        (1, 1, "raw", "only"),
        *((2, line_no, "raw", line) for line_no, line in enumerate(lines, start=1)),
    ]
    assert_same_rows(
        files.read_lines(spark, str(tmp_path / "raw")).drop("path"), expected
    )


def test_large_archive_is_read_in_ordered_chunks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    content = "".join(
        game(f"p{n}", moves='1. e4 {[Event "no"]} *') for n in range(40)
    ).replace("\n", "\r\n")
    manifest = frame(
        spark, "file_name string, tournament_url string", [("may 3+4.pgn", "open")]
    )
    chunks_df = files.read_pgn(
        spark, write(tmp_path / "may 3+4.pgn", content), manifest, games_per_row=16
    )
    games = split_archives(chunks_df).orderBy("file_id", "game_no").collect()
    assert [(row.white, row.tournament_url) for row in games] == [
        (f"p{n}", "open") for n in range(40)
    ]
    assert {row.file_id for row in games} == {1, 2, 3}


def refused_lines(reading):
    return sorted(row.line for row in reading.refused.collect())


@pytest.mark.parametrize("split_bytes", ["400", "1m"])
def test_records_are_scanned_once_and_trailing_separator_yields_empty_record(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    repeated = ["the same record"] * 60
    contents = {
        "open": [*repeated, ""],
        "whole": repeated,
        "bare": ["", ""],
        "gaps": ["", "", "x", "", ""],
        "single": ["x"],
    }
    for name, texts in (contents | {"empty": []}).items():
        write(tmp_path / "raw" / name, files.BETWEEN_GAMES.join(texts))
    records = files.numbered_records(
        spark, [str(tmp_path / "raw")], files.BETWEEN_GAMES
    )
    expected = [
        (name, n, text)
        for name, texts in contents.items()
        for n, text in enumerate(texts, start=1)
    ]
    assert_same_rows(
        records.selectExpr("split_part(path, '/', -1)", "record_no", "text"), expected
    )
    assert count_scanned_rows(records) < 2 * len(expected)


def test_csv_reader_infers_schema_and_rejects_truncated_line(spark, tmp_path):
    result = files.read_csv_with_header(
        spark, write(tmp_path / "gate.csv", "In,Out,line\r\n0.5,1,a\r\n0.2\r\n")
    )
    assert result.rows.dtypes == [("In", "double"), ("Out", "int"), ("line", "string")]
    assert_same_rows(result.rows, [(0.5, 1, "a")])
    assert refused_lines(result) == ["0.2"]


def test_numeric_readers_reject_malformed_lines(spark, tmp_path):
    songs = files.read_csv_positional(
        spark, write(tmp_path / "s.csv", "9,1\nbad\n\n3,n/a\n1,1"), ["year", "x"]
    )
    assert_same_rows(
        songs.rows.drop("file_id"), [(1, 9.0, 1.0), (4, 3.0, None), (5, 1.0, 1.0)]
    )
    sheet = files.read_sheet_exports(
        spark, write(tmp_path / "sheet.csv", "1,2\nA,B\n3,4\n5"), ["a", "b"]
    )
    assert_same_rows(sheet.rows.select("a", "b"), [(3.0, 4.0)])
    wave = files.read_numeric_text(spark, write(tmp_path / "w.txt", "0  1 2\n7\n"))
    assert_same_rows(wave.rows, [(1, 1, 1.0, 2.0)])
    assert list(map(refused_lines, [songs, sheet, wave])) == [["bad"], ["5"], ["7"]]


def test_json_reader_infers_schema_and_rejects_truncated_line(spark, tmp_path):
    lines = '{"Age": 20, "GPA": 3.5, "Room": 7}\n{"GPA": 4, "Room": "4b"}\n{"GP'
    flat = files.read_json_records(spark, write(tmp_path / "flat.json", lines))
    assert flat.rows.dtypes == [
        ("Age", "bigint"),
        ("GPA", "double"),
        ("Room", "string"),
    ]
    assert_same_rows(flat.rows, [(20, 3.5, "7"), (None, 4.0, "4b")])
    assert refused_lines(flat) == ['{"GP']
    document = json.dumps({"Exam 1": [{"Score": 1}, {"Score": 2}]}, indent=2)
    nested = files.read_json_records(
        spark, write(tmp_path / "nested.json", document), multiline=True
    )
    assert_same_rows(nested.rows.select("`Exam 1`.Score"), [([1, 2],)])


def test_incremental_landing_continues_file_ids_and_is_idempotent(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    for response_id, name in enumerate(["may", "june"], start=1):
        response = json.dumps(
            {
                "response_id": response_id,
                "url": API_BASE_URL,
                "fetched_at": "2022-01-02T03:04:05",
            }
        )
        write(raw_dir / "api" / f"{name}.json", f"{response}\n{response[:30]}")
        write(raw_dir / "pgn" / f"{name}.pgn", "notes\n" + game(name))
        write(raw_dir / "ratings" / f"{name}.txt", name)
        landing.land(spark, str(raw_dir), data_dir)
    landing.land(spark, str(raw_dir), data_dir)
    assert_same_rows(
        read_table(spark, data_dir, "api_responses").select("response_id"), [(1,), (2,)]
    )
    assert read_quarantine(storage.Folder(spark, data_dir), "api").count() == 2
    assert_same_rows(
        chess.read_pgn_archives(spark, data_dir).select("file_id", "white"),
        [(1, "may"), (2, "june")],
    )
    assert_same_rows(
        read_folder(spark, data_dir, "ratings"), [(1, 1, "may"), (2, 1, "june")]
    )


def test_cli_processes_raw_files_end_to_end(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "result")
    response = {
        "response_id": 1,
        "url": f"{API_BASE_URL}/player/a",
        "status": 200,
        "body": '{"player_id": 1, "username": "a"}',
    }
    write(
        raw_dir / "students" / "one.json",
        '{"Name": "Ada", "Age": 20}\n{"Name": "Bo", "Age": 30}\n',
    )
    write(
        raw_dir / "api" / "day.json",
        json.dumps(response | {"fetched_at": "2022-01-02T03:04:05"}),
    )
    write(raw_dir / "pgn" / "open.pgn", game())
    write(raw_dir / "pgn_manifest.csv", "file_name,tournament_url\nopen.pgn,open\n")
    cli.main(["land", "--source", str(raw_dir), "--data", data_dir])
    cli.main(["students_under_22", "--data", data_dir, "--result", result_dir])
    assert_same_rows(spark.read.parquet(result_dir), [("Ada",)])
    assert_same_rows(
        chess.normalize_players(spark, data_dir).select("player_id", "reasons"),
        [("1", None)],
    )
    assert_same_rows(
        chess.read_pgn_archives(spark, data_dir).select("tournament_url", "white"),
        [("open", "ann")],
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in cli.discover_jobs() if name not in help_text] == []


def test_cli_forwards_job_specific_options(spark, small_dir, tmp_path):
    cli.main(
        [
            "assign_minibatches",
            "--data",
            small_dir,
            "--epochs",
            "2",
            "--result",
            str(tmp_path / "batches"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "batches")).select("epoch").distinct(),
        [(1,), (2,)],
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    assert "EqualTo(folder,students)" in get_final_plan(
        students.students_under_22(spark, small_dir)
    )
    assert "EqualTo(agent,pendulum)" in get_final_plan(
        trajectories.gaussian_log_prob(spark, small_dir)
    )
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_final_plan(trajectories.block_mean_scores(spark, small_dir)),
    )
    assert read_schemas == [
        "struct<run_id:bigint,seq:bigint,reward:double,done:boolean>"
    ]


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = storage.materialize(spark.range(3))
    with storage.ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert Path(scratch.folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch.folder.path).exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(fake_spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)

import pytest

from quadbyte import cli
from quadbyte.sources.versions import read_table
from tests.helpers import NOON, make_df, pack, summary, unpack


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args):
        exit_code = cli.main([*map(str, args)])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return invoke_cli


def test_defaults_to_2_gib_data_bin_and_strict_mode():
    create_args, summarize_args = (
        cli.build_parser().parse_args([name]) for name in ("create", "summarize")
    )
    assert (create_args.path, create_args.size_gib) == ("data.bin", 2)
    assert (summarize_args.path, summarize_args.mode) == ("data.bin", "strict")


def test_summarizes_created_file(run, tmp_path):
    path = tmp_path / "data.bin"
    assert run("create", path, "--size-gib", 2**-20)[0] == 0
    exit_code, output = run("summarize", path)
    assert exit_code == 0
    assert all(
        str(stat) in output for stat in (256, *summary(unpack(path.read_bytes())))
    )


@pytest.mark.parametrize("mode", ["strict", "parallel"])
def test_missing_file_error_includes_file_name(run, tmp_path, mode):
    exit_code, output = run("summarize", tmp_path / "absent.bin", "--mode", mode)
    assert (exit_code, "absent.bin" in output) == (1, True)


def test_truncated_file_fails_with_file_name_unless_parallel(run, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(6))
    exit_code, output = run("summarize", tmp_path / "cut.bin")
    assert (exit_code, "cut.bin is truncated" in output) == (1, True)
    assert run("summarize", tmp_path / "cut.bin", "--parallel")[0] == 0


def test_inspect_output_includes_file_names(run, tmp_path):
    (tmp_path / "stuck.bin").write_bytes(pack([1] + [4242] * 9))
    exit_code, output = run("inspect", "runs", tmp_path)
    assert (exit_code, "stuck.bin" in output, "4242" in output) == (0, True, True)


@pytest.mark.parametrize("command", ["estimate", "resume"])
def test_reports_per_file_totals_for_directory(run, tmp_path, command):
    (tmp_path / "one.bin").write_bytes(pack([4000, 242]))
    store_args = [tmp_path / "_store"] if command == "resume" else []
    exit_code, output = run(command, tmp_path, *store_args)
    assert (exit_code, "one.bin" in output, "4242" in output) == (0, True, True)


def test_runs_job_by_name_and_saves_result(spark, run, sample_tables, tmp_path):
    assert "summarize_chunks" in run("jobs")[1]
    output_args = "--output", tmp_path / "chunks", "--save", tmp_path / "result"
    assert run("run", "summarize_chunks", sample_tables, *output_args)[0] == 0
    chunks_df, result_df = (
        read_table(spark, str(tmp_path / name)) for name in ("chunks", "result")
    )
    assert chunks_df.count() == result_df.count() > 0
    assert run("run", "summarize", sample_tables, "--output", tmp_path)[0] == 1


def test_watch_ingests_files_from_input_directory(spark, run, tmp_path):
    input_df = make_df(spark, [(1, 1, pack([4242]), None, NOON)], "feed_records")
    input_df.write.parquet(str(tmp_path / "inbox"))
    exit_code, output = run(
        "watch", "running-summary", tmp_path / "inbox", tmp_path / "job"
    )
    assert (exit_code, "4242" in output) == (0, True)

import pytest

from quadbyte.llm.__main__ import main
from quadbyte.sources.versions import read_table


def test_job_writes_to_output_and_save_paths(spark, data_dir, tmp_path, capsys):
    path_args = [
        "--output",
        str(tmp_path / "archives"),
        "--save",
        str(tmp_path / "result"),
    ]
    main(["archive_pages", str(data_dir / "sf0.001"), *path_args])
    assert "payload_digest" in capsys.readouterr().out
    assert list((tmp_path / "archives").rglob("*.wacz"))
    pages_df = spark.read.parquet(str(data_dir / "sf0.001" / "pages.parquet"))
    assert read_table(spark, str(tmp_path / "result")).count() == pages_df.count()


def test_rejects_output_option_when_job_writes_no_files(capsys):
    with pytest.raises(SystemExit):
        main(["shard_documents", "tables", "--output", "folder"])
    assert "use --save" in capsys.readouterr().err

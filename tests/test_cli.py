import pytest

from finloom import cli
from tests.support import land


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.QUERIES.keys()


def test_query_writes_all_rows(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "route_questions",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "routes"),
        ]
    )
    routes = spark.read.parquet(str(tmp_path / "routes"))
    questions = spark.read.parquet(f"{data_dir}/questions.parquet")
    assert routes.count() == questions.count()


def test_refresh_job_writes_five_tables(uploads, tmp_path, capsys):
    land(
        uploads,
        {
            "csv/pnl_raw/a.csv": "Period,Business_Segment,Revenue\nQ1,CP,5\n",
            "docs/10k/a.pdf": "one\ftwo",
        },
    )
    cli.main(
        [
            "job",
            "refresh",
            "--landing",
            str(uploads),
            "--schema",
            "daily",
            "--location",
            str(tmp_path / "lake"),
        ]
    )
    assert capsys.readouterr().out.count("done") == 5


def test_stream_processes_available_files(spark, uploads, tmp_path):
    land(uploads, {"docs/10q/a.pdf": "Fiscal year: 2024"})
    cli.main(
        [
            "stream",
            "reports",
            "--source",
            str(uploads),
            "--target",
            str(tmp_path / "live"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "live/figures")).first().fiscal_year == 2024
    )

"""End-to-end CLI tests, from a raw file to published metrics."""

import pytest

from plyworks import cli
from plyworks.runtime.session import create_local_df
from plyworks.schemas import PGN_TEXTS
from plyworks.streaming.texts import LatestGames
from tests.odd_tables import make_game_text, make_text_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_ingest_then_analyze_then_resume(tmp_path, capsys):
    (tmp_path / "club.pgn").write_text(
        make_game_text(ECO="C20", TimeControl="300")
        + "\n\n"
        + make_game_text("1. d4", ECO="A40")
    )
    corpus_args = f"--corpus-id club --parsed {tmp_path}/parsed"
    source_args = f"--source-type upload --raw {tmp_path} --key club.pgn"
    cli.main(
        f"ingest {corpus_args} {source_args} --time-control blitz --replay".split()
    )
    for _ in range(2):
        cli.main(
            f"analyze {corpus_args} --output {tmp_path}/out --metrics Positions,openings --resume".split()
        )
    assert capsys.readouterr().out.splitlines() == [
        "openings: 1 documents",
        "positions: 2 documents",
        "club is already done",
    ]


def test_upsert_and_stream_keep_latest_game_version(spark, tmp_path):
    texts = create_local_df(
        spark,
        make_text_rows(
            [make_game_text(Site="x/g"), make_game_text(Site="x/g", Result="1-0")]
        ),
        PGN_TEXTS,
    )
    texts.write.parquet(f"{tmp_path}/inbox/pgn_texts")
    cli.main(
        f"upsert --texts {tmp_path}/inbox/pgn_texts --parsed {tmp_path}/parsed".split()
    )
    cli.main(
        f"stream latest-games --inbox {tmp_path}/inbox --output {tmp_path}/live".split()
    )
    for games in (
        spark.read.parquet(f"{tmp_path}/parsed/games"),
        LatestGames(spark, f"{tmp_path}/live").result(),
    ):
        assert games.select("game_id", "result").collect() == [("g", "1-0")]


def test_query_writes_result(spark, odd, tmp_path):
    cli.main(
        f"query annotation_coverage --tables {odd} --result {tmp_path}/coverage".split()
    )
    assert spark.read.parquet(f"{tmp_path}/coverage").count() == 5


@pytest.mark.parametrize(
    "arguments",
    ["--source-type upload --key a", "--corpus-id club --source-type ftp --key a"],
)
def test_rejects_missing_corpus_id_or_unknown_source_type(arguments):
    with pytest.raises(SystemExit):
        cli.main(f"ingest --raw raw --parsed parsed {arguments}".split())

"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from seasonlake import model
from seasonlake.catalog import open_catalog
from seasonlake.cli import main
from seasonlake.sources.tables import DataFolder
from seasonlake.streaming.landing import LandingZone
from tests.compare import collect_multiset, write_file


@pytest.fixture
def run(spark, test_data, tmp_path, capsys):
    """Return a CLI runner that expands ``DATA`` to the sample data path and ``@`` to ``tmp_path``."""

    def run_command(command: str, *extra_args: str) -> str:
        command = command.replace("DATA", str(test_data / "sf0.001")).replace(
            "@", f"{tmp_path}/"
        )
        main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_responses_to_reports(spark, run, tmp_path):
    assert "anime_broadcast" in run(
        "collect --data DATA --catalog @catalog --ledgers @ledgers"
    )
    run("replay --data DATA --catalog @catalog --ledgers @ledgers")
    run("recover --catalog @catalog --ledgers @ledgers")
    run("salvage --catalog @catalog")
    run("compact --catalog @catalog")
    catalog = open_catalog(spark, tmp_path / "catalog")
    assert set(collect_multiset(catalog.schedule).values()) == {1}

    assert "agg_top_genres" in run(
        "reports --catalog @catalog --output @reports --year 2023"
    )
    run("sql --catalog @catalog --save @count", "SELECT count(*) AS items FROM anime")
    assert (
        spark.read.parquet(str(tmp_path / "count")).first()[0]
        == catalog.anime.count()
        > 0
    )
    run("sample --catalog @catalog --size 3 --save @sample")
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 3


def test_words_with_default_and_custom_stop_words(spark, run, tmp_path):
    run("import --data DATA --catalog @catalog")
    write_file(tmp_path / "stop.txt", "Of\n")
    assert " the|" not in run("words --catalog @catalog")
    custom_output = run("words --catalog @catalog --stop-words @stop.txt --limit 50")
    assert " the|" in custom_output and " of|" not in custom_output
    run("scores --data DATA --catalog @catalog --output @scores")


def test_snapshots_and_archives(spark, run, tmp_path):
    snapshot_output = run(
        "snapshot --data DATA --files @none --output @kept --ledgers @ledgers"
    )
    assert "collected" in snapshot_output
    run(
        "load-snapshots --files @none --snapshots @kept --catalog @catalog --ledgers @ledgers"
    )
    assert open_catalog(spark, tmp_path / "catalog").anime.count() > 0
    backfill_output = run(
        "backfill --data DATA --output @raw --ledgers @ledgers --years 1950 1950"
    )
    assert backfill_output.count("missing") == 16
    run("archive --data DATA --output @batches")
    assert list(tmp_path.glob("batches/year=*/season=*/*.json"))


def test_streaming_load_matches_batch_load(spark, test_data, run, tmp_path):
    data = DataFolder(spark, test_data / "sf0.001")
    LandingZone(spark, tmp_path / "records", model.LISTING_RECORDS).add(
        data.listing_records
    )
    run("stream --landing @records --catalog @streamed --checkpoint @progress")
    run("load --data DATA --catalog @loaded --ledgers @ledgers")
    stream_catalog, batch_catalog = (
        open_catalog(spark, tmp_path / name) for name in ("streamed", "loaded")
    )
    assert collect_multiset(stream_catalog.anime) == collect_multiset(
        batch_catalog.anime
    )
    assert "anime_count" in run(
        "count-tags --landing @records --catalog @loaded --output @counts --checkpoint @state"
    )


def test_consolidate_preserves_rows_after_multi_commit_load(spark, run, tmp_path):
    run("load --data DATA --catalog @catalog --ledgers @ledgers --years-per-commit 24")
    links_before = collect_multiset(open_catalog(spark, tmp_path / "catalog").links)
    assert "anime_tags/write=v1-" in run("consolidate --catalog @catalog")
    assert (
        collect_multiset(open_catalog(spark, tmp_path / "catalog").links)
        == links_before
    )


def test_monitor_reports_fetch_health_from_landing_zone(
    spark, test_data, run, tmp_path
):
    responses = DataFolder(spark, test_data / "sf0.001").listing_responses
    LandingZone(spark, tmp_path / "landing", model.LISTING_RESPONSES).add(responses)
    output = run(
        "monitor fetch_health --landing @landing --output @out --checkpoint @state"
    )
    assert " tv|" in output


def test_query_runs_by_name_and_rejects_unknown_name(run):
    assert "reports.top_genres: Genres by" in run("queries")
    assert "genre_name" in run("query reports.top_genres --data DATA")
    with pytest.raises(SystemExit):
        run("query reports.top_genre --data DATA")

import json

import pytest

from fibershift.cli import TOKEN_ENV_VAR, main
from fibershift.jobs import discover_jobs
from tests.network import build_small_network
from tests.support import read_csv, read_log

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(data, out):
    return ["--data", data(**build_small_network()), "--out", str(out)]


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_import_without_host_is_dry_run_in_separate_directory(folders, out):
    main(["import", "cto", "--limit", "1", *folders])
    assert [path.name for path in out.iterdir()] == ["rehearsal"]
    assert [entry["ref"] for entry in read_log(out / "rehearsal", "CTOs")] == ["Ñ 1"]


def test_live_import_requires_token(folders, monkeypatch):
    monkeypatch.delenv(TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=TOKEN_ENV_VAR):
        main(["import", "olt", "--host", "target.example", *folders])


def test_export_path_uses_given_timestamp(folders, out):
    main(["export", "client", "--time", "2025-02-03T04:05:06", *folders])
    assert len(read_csv(out / "reports" / "export_clients_2025-02-03-04-05-06")[1]) == 1


def test_job_writes_results_to_parquet(spark, folders, out):
    main(["job", "nap_occupancy", *folders])
    assert spark.read.parquet(str(out / "results" / "nap_occupancy")).count() == 2


def test_job_options_are_parsed_by_type_and_validated(spark, folders, out):
    main(["job", "nap_page", "--set", "offset=1", *folders])
    assert [
        row.codigo
        for row in spark.read.parquet(str(out / "results" / "nap_page")).collect()
    ] == ["BARE"]
    with pytest.raises(SystemExit, match="no option 'ofset'"):
        main(["job", "nap_page", "--set", "ofset=1", *folders])

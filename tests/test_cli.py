import inspect

import pytest

from playmart import cli
from tests.deliveries import CSV_HEADER, csv_line
from tests.helpers import write_files


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_options_match_job_signature(command):
    job, options = cli.COMMANDS[command]
    inspect.signature(job).bind("database", **dict.fromkeys(options.split()))


def test_listeners_command_prints_loaded_data(db, tmp_path, capsys):
    csv_root = write_files(
        tmp_path, {"a.csv": [CSV_HEADER, csv_line(song="Don't Stop")]}
    )
    cli.main(["lookup-load", "--database", db.name, "--csv-root", csv_root])
    cli.main(["listeners", "--database", db.name, "--title", "Don't Stop"])
    assert "Berg" in capsys.readouterr().out


def test_strict_check_exits_on_failure(db):
    cli.main(["reset", "--database", db.name])
    with pytest.raises(SystemExit, match="has faults"):
        cli.main(["check", "--database", db.name, "--strict"])

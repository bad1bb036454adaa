import pytest

from deedstat.cli import main
from deedstat.sources.store import StoredTable
from tests import samples


def test_list_prints_analysis_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Six price models compared" in capsys.readouterr().out


def test_run_rejects_unknown_analysis(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--analysis", "horoscope", "--data-dir", "anywhere"])
    assert "no analysis named horoscope" in capsys.readouterr().err


def test_run_saves_result_and_show_prints_it(spark, odd_register, tmp_path, capsys):
    options = ["--data-dir", odd_register, "--output-dir", str(tmp_path)]
    assert main(["run", "--analysis", "distinct_zipcodes", *options]) == 0
    assert main(["show", "--table-dir", f"{tmp_path}/result"]) == 0
    assert capsys.readouterr().out.count("63001") == 2


def test_describe_profiles_arbitrary_csv(spark, tmp_path, capsys):
    samples.write_csv(tmp_path / "a.csv", ["1,x,surplus", "3"], header="sq. m,note")
    assert main(["describe", "--input-dir", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert "|sq.m|number|2|0|1.0|1.5|2.0|2.0|2.5|3.0|" in stdout.replace(" ", "")
    assert "2 line(s) had too few or too many fields" in stdout


def test_invalid_delivery_exits_with_error_message(spark, tmp_path, capsys):
    samples.write_csv(tmp_path / "in" / "a.csv", [], header="ID,BOROUGH")
    assert (
        main(
            [
                "study",
                "--input-dir",
                f"{tmp_path}/in",
                "--output-dir",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert (
        "lacks the needed column(s): BUILDING CLASS CATEGORY" in capsys.readouterr().err
    )


def test_stream_processes_available_input(spark, tmp_path):
    samples.write_table(
        tmp_path / "in" / "a.parquet", "sale_feed", [samples.make_filing(1, 1)]
    )
    options = ["--input-dir", f"{tmp_path}/in", "--output-dir", f"{tmp_path}/out"]
    assert main(["stream-weekly", *options]) == 0
    (week,) = StoredTable(spark, tmp_path / "out" / "weekly_prices").read().collect()
    assert (week.n, week.price_millions) == (1, 0.5)

import pytest

from medalla.__main__ import main


def test_cli_job_validate_and_publish(spark, sf0001, scratch, capsys):
    assert main(["job", "enrolment_kpis", "--input", sf0001]) == 0
    assert "inscritos_por_vaga" in capsys.readouterr().out
    assert main(["validate", "--input", sf0001]) in (0, 1)
    assert main(["publish", "--input", sf0001, "--output", scratch]) == 0
    run = spark.read.parquet(f"{sf0001}/enrol_src.parquet").select("run_id").first()[0]
    assert main(["publish-runs", "--input", sf0001, "--output", scratch, "--run-id", run]) == 0
    assert "enrolment_dashboard_table" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["job", "_t", "--input", sf0001])

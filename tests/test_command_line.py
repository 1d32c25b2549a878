from __future__ import annotations

from datetime import date

import pytest

from starmart.cli import main
from starmart.pipelines import create_pipeline
from starmart.queries import load_query_sql
from starmart.settings import Settings
from tests.support import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def places(tmp_path) -> list[str]:
    return [
        "--lake",
        str(tmp_path / "lake"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]


def test_sales_stages_can_run_individually(spark, odd_folder, places, tmp_path, capsys):
    common_args = ["--source", "sales", "--catalog-prefix", "by_stage", *places]
    assert main(["load", *common_args]) == 1
    assert "No snapshot of sales.times" in capsys.readouterr().err
    assert main(["report", *common_args]) == 1
    assert "fct_sales has not been loaded" in capsys.readouterr().err

    assert main(["extract", *common_args, "--exports", odd_folder]) == 0
    for command in ("compact", "load", "build", "history", "inventory", "unused"):
        assert main([command, *common_args]) == 0
    assert main(["test", *common_args]) == 1
    assert "relationships" in capsys.readouterr().out

    assert main(["report", *common_args, "--output", str(tmp_path / "out")]) == 0
    report_df = spark.read.parquet(str(tmp_path / "out" / "channel_rank"))
    assert_matches_sql(report_df, load_query_sql("channel_revenue_rank"), odd_folder)


def test_shop_pipeline_is_idempotent(spark, odd_folder, places):
    pipeline = create_pipeline(
        spark, Settings("shop", *places[1::2], "twice", odd_folder)
    )
    assert not pipeline.run()
    first_run_rows = {
        table.name: collect_rows(table.read()) for table in pipeline.warehouse.tables()
    }
    pipeline.run()
    assert len(first_run_rows) == 21
    for name, rows in first_run_rows.items():
        assert_rows(spark.table(name).drop("load_id"), rows)


def test_custom_tables_are_validated_against_rules_file(
    spark, odd_folder, places, tmp_path, capsys
):
    source_args = [
        "--source",
        "own",
        "--fact",
        "lineitem",
        "--time-column",
        "l_shipdate",
    ]
    common_args = [*source_args, "--dimensions", "part,nation", *places]
    assert main(["run", *common_args, "--exports", odd_folder]) == 0
    assert spark.table("starmart_own_models.stg_part").columns == [
        "p_partkey",
        "p_name",
    ]

    rules_path = tmp_path / "the rules.toml"
    rules_path.write_text(
        '[dim_part]\nrelationships = { p_partkey = "dim_part.p_partkey" }'
    )
    assert main(["test", *common_args, "--rules", str(rules_path)]) == 0
    rules_path.write_text('[dim_nation]\nunique = ["n_nationkey"]')
    assert main(["test", *common_args, "--rules", str(rules_path)]) == 1
    assert "n_nationkey" in capsys.readouterr().out
    rules_path.write_text('[dim_nation]\npositive = ["n_nationkey"]')
    with pytest.raises(SystemExit):
        main(["test", *common_args, "--rules", str(rules_path)])
    assert "unknown rules positive" in capsys.readouterr().err


def test_rejects_unknown_source(spark, places, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--source", "ledger", *places])
    assert "Unknown source 'ledger'" in capsys.readouterr().err


def test_queries_can_be_listed_and_run(spark, odd_folder, capsys):
    assert main(["queries"]) == 0
    assert "top_products: The ten product names" in capsys.readouterr().out
    assert main(["query", "revenue_by_channel", "--exports", odd_folder]) == 0
    assert "Web Shop" in capsys.readouterr().out


def test_explicit_settings_override_environment():
    # The password is a dummy value for this test.
    environment = {
        "STARMART_SOURCE": "shop",
        "STARMART_LAKE": "lake",
        "STARMART_SNAPSHOT_DATE": "2025-01-06",
        "STARMART_JDBC_OPTION_password": "made-up",
    }
    settings = Settings.from_environment(
        environment, source="sales", warehouse="w", lake=None
    )
    assert (settings.source, settings.lake) == ("sales", "lake")
    assert settings.snapshot_date == date(2025, 1, 6)
    assert settings.jdbc_options == {"password": "made-up"}
    assert "made-up" not in repr(settings)

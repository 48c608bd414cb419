from pathlib import Path

import pytest

from funnelhouse.catalog import all_queries
from funnelhouse.cli import main
from tests.support import rows_of, get_sample_dir

# Synthetic CSV delivery. The decimal comma in the last transaction is intentionally invalid.
FILES = {
    "users": [
        "user_id,signup_at,country,device,marketing_channel",
        "1,2024-01-01 10:00:00,DE,iOS,Organic",
        "2,2024-01-01 12:00:00,DE,Android,Social",
    ],
    "kyc": [
        "user_id,kyc_started_at,kyc_completed_at,kyc_status",
        "1,2024-01-01 10:30:00,2024-01-01 11:00:00,APPROVED",
    ],
    "cards": ["user_id,card_activated_at,card_type", "1,2024-01-02 11:00:00,Virtual"],
    "transactions": [
        "user_id,transaction_time,amount_eur,category,merchant_country,transaction_type",
        "1,2024-01-03 23:00:00,10.00,Groceries,DE,CARD_PAYMENT",
        "1,2024-01-03 23:00:00,10.00,Groceries,DE,CARD_PAYMENT",
        "1,2024-02-01 00:00:00,30.50,Travel,FR,TRANSFER",
        '1,2024-02-02 00:00:00,"9,99",Travel,FR,TRANSFER',
    ],
    "funnel_events": [
        "user_id,step_order,step_name,event_time",
        "1,1,VIEWED_SIGNUP,2024-01-01 10:00:00",
        "1,2,STARTED_REGISTRATION,2024-01-01 10:15:00",
        "2,1,VIEWED_SIGNUP,2024-01-01 12:00:00",
    ],
}


def test_cli_end_to_end_from_csv_files(spark, tmp_path, capsys):
    for feed, lines in FILES.items():
        (tmp_path / f"{feed}.csv").write_text("\n".join(lines))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    def read_output(subdir: str, *columns: str):
        return rows_of(
            spark.read.parquet(str(tmp_path / subdir)).select(*columns or "*")
        )

    main(["refresh", "--csv", str(tmp_path), *warehouse_args])
    assert "fct_transactions" in capsys.readouterr().out
    assert read_output("warehouse/quarantine", "line_no", "bad_column") == [
        (5, "amount_eur")
    ]

    main(["dashboard", *warehouse_args, "--reports", str(tmp_path / "reports")])
    assert read_output("reports/run-*/activation_by_country") == [("DE", 2, 1, 0.5, 1)]

    field_args = [
        "--dimensions",
        "country",
        "--measures",
        "total_amount_eur",
        "steps_count",
    ]
    filter_args = ["--where", "fct_transactions", "category = 'Groceries'"]
    main(
        [
            "explore",
            "dim_users",
            *warehouse_args,
            *field_args,
            *filter_args,
            "--save",
            f"{tmp_path}/a",
        ]
    )
    assert read_output("a") == [("DE", 20.0, 2)]

    main(["explore", "dim_users", *warehouse_args, *field_args, "--formatted"])
    assert "€50" in capsys.readouterr().out

    statement = "SELECT time_to_kyc_hours, time_card_to_first_tx_hours FROM dim_users"
    main(["sql", statement, *warehouse_args, "--save", f"{tmp_path}/b"])
    assert read_output("b") == [(None, None), (1.0, 36.0)]


def test_lists_and_runs_queries(spark, capsys):
    main(["list"])
    assert "event_funnel" in capsys.readouterr().out
    command = ["query", "event_funnel", "--data", get_sample_dir("sf0.001")]
    main(command)
    assert "FIRST_TOPUP" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main([*command, "--output", "unused"])


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in readme] == []

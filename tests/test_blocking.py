"""Tests for card block periods, using synthetic data and hand-computed expected results."""

from tests.support.frames import make_timestamp, to_row_multiset, day, write_tables
from tillwatch.queries.dimensions import card_block_periods


def test_block_periods_reflect_master_changes_and_blacklist_as_of_run_time(
    spark, tmp_path
):
    changes = [
        ("account", "renewed", "02-10 12:00", {"valid_to": day("12-31")}),
        ("account", "renewed at the run", "02-26 07:00", {}),
        ("account", "renewed too late", "02-26 07:00:01", {}),
        ("card", "moved", "02-12 00:00", {"account": "listed"}),
        ("card", "moved at the run", "02-26 07:00", {"account": "expired"}),
        ("card", "expired", "02-21 09:00", {"is_deleted": True}),
        ("card", "expired", "02-22 09:00", {"account": "expired"}),
    ]
    expiring_accounts = ("renewed", "renewed at the run", "renewed too late", "moved")
    blacklists = {"02-11": "00 01", "02-15": "9999"}
    input_tables = {
        "cards": [
            {"card_num": key, "account": key}
            for key in (*expiring_accounts, "expired", "later")
        ],
        "accounts": [
            *[{"account": key, "valid_to": day("02-05")} for key in expiring_accounts],
            *[{"account": key, "client": key} for key in ("listed", "expired")],
            {"account": "later", "valid_to": day("02-27")},
        ],
        "bank_clients": [
            {"client_id": "listed", "passport_num": "000 1"},
            {"client_id": "expired", "passport_valid_to": day("02-20")},
        ],
        "master_changes": [
            {
                "change_id": n,
                "entity": entity,
                "entity_key": key,
                "changed_at": make_timestamp(time),
            }
            | {"is_deleted": False, **attributes}
            for n, (entity, key, time, attributes) in enumerate(changes, 1)
        ],
        "blacklist_snapshots": [
            {
                "row_id": 1,
                "file_date": day(file_date),
                "entry_date": "11.2.2024",
                "passport": passport,
            }
            for file_date, passport in blacklists.items()
        ],
    }
    assert to_row_multiset(
        card_block_periods(spark, write_tables(tmp_path, input_tables))
    ) == {
        (
            "renewed",
            make_timestamp("02-05"),
            make_timestamp("02-10 12:00"),
            ("contract",),
        ): 1,
        (
            "renewed at the run",
            make_timestamp("02-05"),
            make_timestamp("02-26 07:00"),
            ("contract",),
        ): 1,
        ("renewed too late", make_timestamp("02-05"), None, ("contract",)): 1,
        (
            "moved",
            make_timestamp("02-05"),
            make_timestamp("02-15"),
            ("blacklist", "contract"),
        ): 1,
        (
            "moved at the run",
            make_timestamp("02-26 07:00"),
            None,
            ("expired_passport",),
        ): 1,
        (
            "expired",
            make_timestamp("02-20"),
            make_timestamp("02-21 09:00"),
            ("expired_passport",),
        ): 1,
        ("expired", make_timestamp("02-22 09:00"), None, ("expired_passport",)): 1,
    }

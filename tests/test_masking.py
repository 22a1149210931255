"""Test data masking and publishing the masked copy. All secrets and identities are synthetic."""

import hmac

import pytest

from tests.support.frames import to_row_multiset, day, make_operation, write_tables
from tillwatch.cli import MASKING_SECRET_CONF, main
from tillwatch.frames import create_literal_df
from tillwatch.operators import masking
from tillwatch.operators.masking import Masker
from tillwatch.plans.masked_copy import MaskedTables, MaskingError, publish_masked_copy
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Warehouse


def token(secret, value):
    return value and hmac.new(secret.encode(), value.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", ["made-up", "k" * 64, "ключ" * 20])
def test_tokens_match_standard_hmac_and_query_plan_does_not_expose_key(
    spark, capsys, secret
):
    plaintexts = [None, "", "  ", "00 01", "0001", "00\u00a001", "Ким" * 500]
    rows = [(text, text, day("01-01"), text) for text in plaintexts]
    schema = "phone string, passport string, date_of_birth date, terminal string"
    masked_df = Masker(spark, secret).mask(create_literal_df(spark, rows, schema))
    assert to_row_multiset(masked_df) == {
        (
            token(secret, text),
            token(secret, text and text.replace(" ", "")),
            None,
            text,
        ): 1
        for text in plaintexts
    }
    masked_df.explain(extended=True)
    assert "0x" not in capsys.readouterr().out


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        Masker(spark, "")


def test_masked_copy_that_loses_findings_does_not_replace_published_copy(
    spark, tmp_path, monkeypatch
):
    blacklist_row = {
        "row_id": 1,
        "file_date": day("03-01"),
        "entry_date": "1.3.2024",
        "passport": "0001",
    }
    source_tables = {
        "card_transactions": [make_operation("1", "03-01 10:00")],
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1"}],
        "bank_clients": [{"client_id": "K1", "passport_num": "00 01"}],
        "blacklist_snapshots": [blacklist_row],
    }
    tables = Tables(spark, write_tables(tmp_path, source_tables))
    target_path = tmp_path / "copy"
    spark.conf.set(MASKING_SECRET_CONF, "made-up-first")
    main(["mask", "--tables", tables.folder, "--target", str(target_path)])

    monkeypatch.setattr(masking, "PASSPORTS", ("passport_num",))
    with pytest.raises(MaskingError, match="blacklisted_passport"):
        publish_masked_copy(tables, "made-up-second", str(target_path))

    masked_tables = MaskedTables.published(Warehouse(spark, str(target_path)))
    assert all(
        masked_tables[name].dtypes == tables[name].dtypes
        for name in catalog.MASKED_TABLES
    )
    assert masked_tables["cards"].first().card_num == token("made-up-first", "C1")
    assert not any(
        b"made-up" in path.read_bytes()
        for path in target_path.rglob("*")
        if path.is_file()
    )
